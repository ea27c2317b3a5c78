"""End-to-end jobs: each reads the input tables from a folder and returns its result."""
