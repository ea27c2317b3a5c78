"""Overlap of documents with benchmark items, found by winnowing.

Of the hashes of short word runs in a window, the least is its fingerprint. Equal windows have equal
fingerprints, so every shared span of a window's length is found. Documents and items first compare
fingerprints; only windows with a common one are compared as a whole.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.llm import lookups
from shopsense.llm.words import ALPHANUMERIC, Words, sliding_min, split_words, text_bytes, window_hashes

NO_ITEM = np.iinfo(np.int64).min
RESULT = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<long>, kept_text string"


def _windows(words: Words, length: int) -> np.ndarray:
    """Positions where a window of this length begins."""
    return np.flatnonzero(words.left() >= length)


def _fingerprints(words: Words, length: int, at: np.ndarray) -> np.ndarray:
    run = -(-length // 2)
    return sliding_min(window_hashes(words.hashes, run), length - run + 1)[at] if len(at) else np.zeros(0, np.uint64)


def _whole(words: Words, length: int, at: np.ndarray) -> np.ndarray:
    return window_hashes(words.hashes, length)[at] if len(at) else np.zeros(0, np.uint64)


def _both(keys: np.ndarray, notes: np.ndarray, group: np.ndarray) -> np.ndarray:
    sides = [np.bincount(group[notes == side], minlength=len(keys)) > 0 for side in (1, 2)]
    return (sides[0] & sides[1]).astype(np.uint8)


def _items(keys: np.ndarray, notes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each key how many items hold it, then their ids. A bucket may hold no item's key at all."""
    out = np.empty(len(keys), object)
    out[:] = [bytes(8)] * len(keys)
    real = notes != NO_ITEM
    order = np.lexsort((notes[real], group[real]))
    owner, ids = group[real][order], notes[real][order]
    cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)) if len(owner) else []
    for a, b in pairwise(cuts):
        found = np.unique(ids[a:b])
        out[owner[a]] = np.concatenate([[len(found)], found]).tobytes()
    return out


class _Candidates:
    """Windows of a chunk of documents whose fingerprint some item has."""

    def __init__(self, table: pa.Table, lengths: list[int], told: pa.Table | None) -> None:
        self.data, self.offsets = text_bytes(table["text"])
        self.words = split_words(self.data, self.offsets, ALPHANUMERIC)
        self.at = [_windows(self.words, n) for n in lengths]
        marks = [_fingerprints(self.words, n, at) for n, at in zip(lengths, self.at, strict=True)]
        self.marks = np.unique(np.concatenate(marks))
        if told is not None:
            common = lookups.answers_of(told, 0, np.uint8)
            self.at = [at[lookups.known(self.marks, common, m) > 0] for at, m in zip(self.at, marks, strict=True)]
            self.keys = [_whole(self.words, n, at) for n, at in zip(lengths, self.at, strict=True)]


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, chunk_bytes: int = lookups.CHUNK_BYTES, carry: str | None = None) -> DataFrame:
    """One row per document of ``documents(doc_id, text)``: words, words hit, and the items they are from.

    Texts of both sides are lower-cased (A-Z) and cut into runs of letters, digits and characters beyond
    ASCII. Each ``window`` consecutive words of an item of ``benchmark(item_id, text)`` are looked for in
    every document; a shorter item is looked for as a whole. A document word inside any occurrence is hit.
    ``items_sha256`` is over the sorted, comma-joined ids of the items found. ``kept_text`` is the text
    without the hit words.

    A null or wordless text has no words and no hits; such an item is never found. Items with the same
    id count once. Words of an item with a null id are hit, but the item is not listed. An empty
    benchmark leaves every document clean. The column ``carry`` is returned as it is, others are ignored.
    """
    items = benchmark.select(F.coalesce("item_id", F.lit(NO_ITEM + 1)).alias("item_id"), "text")
    short = items.mapInArrow(_short_lengths(window), "length int").distinct()
    lengths = [window, *sorted(r.length for r in short.collect())]  # at most window - 1 numbers
    chunks = lookups.chunk_count(documents, "text", chunk_bytes)
    rows = lookups.carrying(documents, carry)
    parts = lookups.in_chunks(rows, chunks, "doc_id", "text")
    of_items = items.mapInArrow(_item_questions(lengths, chunks), lookups.QUESTIONS)

    marks = parts.groupBy("chunk").applyInArrow(_mark_questions(lengths, chunks), lookups.QUESTIONS)
    common = lookups.answered(marks.unionByName(of_items.where("round = 0")), {0: (np.uint8, _both)}).where("chunk >= 0")
    windows = parts.groupBy("chunk").cogroup(common.groupBy("chunk")).applyInArrow(_window_questions(lengths, chunks), lookups.QUESTIONS)
    found = lookups.answered(windows.unionByName(of_items.where("round = 1")), {1: (np.int64, _items)}).where("chunk >= 0")
    told = common.unionByName(found)
    return parts.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(_result(lengths), lookups.with_carried(RESULT, rows)).transform(lookups.named, carry)


def _item_words(batch: pa.RecordBatch) -> Words:
    return split_words(*text_bytes(batch["text"]), ALPHANUMERIC)


def _short_lengths(window: int):
    def lengths(batches):
        for batch in batches:
            counts = np.unique(_item_words(batch).counts)
            yield pa.RecordBatch.from_pydict({"length": pa.array(counts[(counts > 0) & (counts < window)].astype(np.int32))})

    return lengths


def _item_questions(lengths: list[int], buckets: int):
    def ask(batches):
        for batch in batches:
            words = _item_words(batch)
            ids = batch["item_id"].to_numpy(zero_copy_only=False)[words.text_of()]
            size = words.counts[words.text_of()]
            marks, keys, owners = [], [], []
            for length in lengths:
                at = _windows(words, length)
                at = at[(length == lengths[0]) | (size[at] == length)]
                marks.append(_fingerprints(words, length, at))
                keys.append(_whole(words, length, at))
                owners.append(ids[at])
            marks, keys, owners = np.unique(np.concatenate(marks)), np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(keys)
            yield from lookups.packed(0, -1, marks, np.full(len(marks), 2, np.uint8), buckets).to_batches()
            yield from lookups.packed(1, -1, keys[order], owners[order], buckets).to_batches()

    return ask


def _mark_questions(lengths: list[int], buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        marks = _Candidates(table, lengths, None).marks
        return lookups.packed(0, table["chunk"][0].as_py(), marks, np.ones(len(marks), np.uint8), buckets)

    return ask


def _window_questions(lengths: list[int], buckets: int):
    def ask(table: pa.Table, told: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate(_Candidates(table, lengths, told).keys))
        return lookups.packed(1, lookups.chunk_of([table]) or 0, keys, np.full(len(keys), NO_ITEM), buckets)

    return ask


def _result(lengths: list[int]):
    def result(table: pa.Table, told: pa.Table) -> pa.Table:
        seen = _Candidates(table, lengths, told)
        words = seen.words
        keys = np.unique(np.concatenate(seen.keys))
        flat, holders, at = lookups.answers_of(told, 1, np.int64), {}, 0
        for key in keys.tolist():
            if flat[at]:
                holders[key] = flat[at + 1 : at + 1 + flat[at]].tolist()
            at += 1 + flat[at]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        items: list[set[int]] = [set() for _ in range(table.num_rows)]
        real = np.array(sorted(holders), np.uint64)
        for length, starts, own in zip(lengths, seen.at, seen.keys, strict=True):
            hit = np.isin(own, real)
            np.add.at(change, starts[hit], 1)
            np.add.at(change, starts[hit] + length, -1)
            text = np.searchsorted(words.bounds, starts[hit], "right") - 1
            for i, key in set(zip(text.tolist(), own[hit].tolist(), strict=True)):
                items[i].update(holders[key])
        gone = np.cumsum(change[:-1]) > 0
        n_hit = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
        listed = [sorted((i for i in found if i != NO_ITEM + 1), key=str) for found in items]
        texts = table["text"].to_pylist()
        for i in np.flatnonzero(n_hit):
            texts[i] = _without(seen, gone, int(i))
        return pa.table({
            lookups.CARRIED: table[lookups.CARRIED],
            "doc_id": table["doc_id"],
            "n_words": pa.array(words.counts),
            "n_hit": pa.array(n_hit),
            "n_items": pa.array([len(x) for x in listed], pa.int64()),
            "items_sha256": pa.array([hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in listed], pa.string()),
            "contaminated": pa.array(n_hit > 0),
            "items": pa.array(listed, pa.list_(pa.int64())),
            "kept_text": pa.array(texts, pa.string()),
        })

    return result


def _without(seen: _Candidates, gone: np.ndarray, i: int) -> str:
    """A text without its hit words; what stood between two of them goes too."""
    first, last = seen.words.bounds[i], seen.words.bounds[i + 1]
    begin, end = seen.offsets[i], seen.offsets[i + 1]
    keep = np.ones(end - begin, bool)
    edge = np.diff(np.concatenate([[False], gone[first:last], [False]]).astype(np.int8))
    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
        keep[seen.words.starts[first + a] - begin : seen.words.ends[first + b - 1] - begin] = False
    return seen.data[begin:end][keep].tobytes().decode()
