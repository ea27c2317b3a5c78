"""Removal of passages that an earlier document already holds.

A passage is a window of ``min_words`` consecutive words. Windows grow level by level: only where a
window of half the length is shared between documents is one of twice that length looked at, until
the wanted length is reached or no candidate is left. At the shortest level each longer window
stands for the least hash of the short windows inside it, which equal windows have in common, so a
fraction of the short windows has to be compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopsense.llm import lookups
from shopsense.llm.words import SPACED, Words, covered, sliding_min, split_words, text_bytes, window_hashes

NO_DOCUMENT = np.iinfo(np.int64).max
RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def level_lengths(min_words: int, shortest: int = 6) -> list[int]:
    """Window lengths, each at most twice the one before, ending at ``min_words``."""
    lengths = [min_words]
    while lengths[0] >= 2 * shortest - 1:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _shared(keys: np.ndarray, notes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Keys that lie in two documents. A note of 1 says that one chunk has two by itself."""
    return (np.bincount(group, weights=notes + 1, minlength=len(keys)) > 1).astype(np.uint8)


def _earliest(keys: np.ndarray, notes: np.ndarray, group: np.ndarray) -> np.ndarray:
    first = np.full(len(keys), NO_DOCUMENT)
    np.minimum.at(first, group, notes)
    return first


class _Levels:
    """The windows of one chunk, narrowed by the answers received so far."""

    def __init__(self, table: pa.Table, lengths: list[int]) -> None:
        self.data, offsets = text_bytes(table["text"])
        self.words: Words = split_words(self.data, offsets, SPACED)
        ids = table["doc_id"].combine_chunks()
        self.ids = ids.fill_null(NO_DOCUMENT).to_numpy(zero_copy_only=False).astype(np.int64)
        self.owner = self.ids[self.words.text_of()]
        self.lengths, self.left = lengths, self.words.left()
        self.alive = np.flatnonzero((self.left >= lengths[-1]) & (self.owner != NO_DOCUMENT))

    def keys(self, level: int) -> np.ndarray:
        """The key of each live window at a level."""
        if len(self.lengths) > 1 and level == 0:
            short, longest = self.lengths[0], self.lengths[1]
            return sliding_min(window_hashes(self.words.hashes, short), longest - short + 1)[self.alive]
        return window_hashes(self.words.hashes, self.lengths[level])[self.alive] if len(self.alive) else np.zeros(0, np.uint64)

    def asked(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys of a level with their notes."""
        keys = self.keys(level) if len(self.alive) else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], self.owner[self.alive][order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        least = np.minimum.reduceat(owners, first) if len(first) else owners
        if level == len(self.lengths) - 1:
            return keys[first], least
        most = np.maximum.reduceat(owners, first) if len(first) else owners
        return keys[first], (least != most).astype(np.uint8)

    def narrow(self, level: int, answers: np.ndarray) -> None:
        """Keep windows whose key at this level is shared."""
        if len(self.alive):
            keys = self.keys(level)
            self.alive = self.alive[lookups.known(np.unique(keys), answers, keys) > 0]


def remove_repeated_passages(documents: DataFrame, min_words: int = 13, chunk_bytes: int = lookups.CHUNK_BYTES) -> DataFrame:
    """One row per document of ``documents(doc_id, text)``: its words, those removed, what is kept.

    A word goes when a window of ``min_words`` words over it also starts in a document with a smaller
    ``doc_id``. Windows are judged on the input, so a text repeated in every document stays once.
    The kept words are joined by one space.

    A null text has no words. A null ``doc_id`` is neither before nor after another: such a document
    loses nothing and removes nothing. Rows with the same ``doc_id`` don't remove each other's words.
    Documents shorter than a window stay whole. Other columns are ignored.
    """
    lengths = level_lengths(min_words)
    chunks = lookups.chunk_count(documents, "text", chunk_bytes)
    parts = lookups.in_chunks(documents.select("doc_id", "text"), chunks, "doc_id", "text")
    answers = None
    for level in range(len(lengths)):
        questions = _questions(parts, answers, lengths, level, chunks)
        last = level == len(lengths) - 1
        now = lookups.answered(questions, {level: (np.int64, _earliest) if last else (np.uint8, _shared)})
        answers = now if answers is None else answers.unionByName(now)
    return parts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_removal(lengths), RESULT)


def _questions(parts: DataFrame, answers: DataFrame | None, lengths: list[int], level: int, buckets: int) -> DataFrame:
    def ask(table: pa.Table, told: pa.Table | None = None) -> pa.Table:
        state = _Levels(table, lengths)
        for earlier in range(level):
            state.narrow(earlier, lookups.answers_of(told, earlier, np.uint8))
        return lookups.packed(level, lookups.chunk_of([table]) or 0, *state.asked(level), buckets)

    if answers is None:
        return parts.groupBy("chunk").applyInArrow(lambda table: ask(table), lookups.QUESTIONS)
    return parts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda table, told: ask(table, told), lookups.QUESTIONS)


def _removal(lengths: list[int]):
    last = len(lengths) - 1

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        state = _Levels(table, lengths)
        for level in range(last):
            state.narrow(level, lookups.answers_of(told, level, np.uint8))
        gone = np.zeros(len(state.words.hashes), bool)
        if len(state.alive):
            keys = state.keys(last)
            first = lookups.known(np.unique(keys), lookups.answers_of(told, last, np.int64), keys)
            hit = state.alive[first < state.owner[state.alive]]
            gone = covered(hit, lengths[-1], len(gone))
        bounds = state.words.bounds
        removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
        texts = []
        for i, text in enumerate(table["text"].to_pylist()):
            words = (text or "").encode().split()
            if removed[i + 1] > removed[i]:
                words = [words[j] for j in np.flatnonzero(~gone[bounds[i] : bounds[i + 1]])]
            texts.append(b" ".join(words))
        return pa.table({
            "doc_id": table["doc_id"],
            "n_words": pa.array(state.words.counts),
            "n_removed": pa.array(np.diff(removed)),
            "kept_text": pa.array([t.decode() for t in texts], pa.string()),
            "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
        })

    return remove
