"""Preparation of text and vector collections for training language models."""
