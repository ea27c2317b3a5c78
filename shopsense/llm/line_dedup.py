"""Removal of lines that an earlier document already holds, up to one changed word.

Every line is also written with each of its words left out. Two lines are one edit apart exactly when
they agree with the same word left out of both (a changed word), or when one without a word is the
other (an added word). So the deletion variants are hashed and joined, and where the words were left
out tells whether the edit distance is within the bound. A hot line or template costs one key per
chunk: only the earliest document of each variant is kept, never a list of lines.

Most lines have no near line. One half of two lines one edit apart is always equal, so variants are
made only of lines of which another line shares a half.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopsense.llm import lookups
from shopsense.llm.words import _BASE, ALPHANUMERIC, _powers, mixed, split_words, text_bytes

NO_DOCUMENT = np.iinfo(np.int64).max
RESULT = "doc_id long, n_lines long, n_removed long, n_near long, text string"


class _Lines:
    """Lines of a chunk of documents and their keys."""

    def __init__(self, table: pa.Table, near_words: int) -> None:
        self.data, self.offsets = text_bytes(table["text"])
        breaks = np.flatnonzero(self.data == 10) + 1
        self.bounds = np.union1d(self.offsets, breaks)  # where lines begin, and the end
        self.words = split_words(self.data, self.bounds, ALPHANUMERIC)
        ids = table["doc_id"].combine_chunks().fill_null(NO_DOCUMENT).to_numpy(zero_copy_only=False).astype(np.int64)
        self.text = np.searchsorted(self.offsets, self.bounds[:-1], "right") - 1
        self.owner = ids[self.text] if len(self.text) else np.zeros(0, np.int64)
        n, first = self.words.counts, self.words.bounds[:-1]
        self.up, self.down = _powers(1 << int(len(self.words.hashes) + 2).bit_length())
        self.sums = np.append(np.uint64(0), np.cumsum(self.words.hashes * self.up[: len(self.words.hashes)]))
        self.n, self.first = n, first
        self.whole = self._run(first, n, 0)
        self.near = (n >= near_words) & (self.owner != NO_DOCUMENT)

    def _run(self, start: np.ndarray, n: np.ndarray, kind: int) -> np.ndarray:
        """Hash of n words from a start on, different for each kind."""
        body = (self.sums[start + n] - self.sums[start]) * self.down[start]
        return mixed(body + n.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(kind * 0x2545F4914F6CDD1D))

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Both ends of each line, of half its length and of half the length less one; and the line."""
        at = np.flatnonzero(self.near)
        n, first = self.n[at], self.first[at]
        keys = []
        for half in (n // 2, (n - 1) // 2):
            keys += [self._run(first, half, 1), self._run(first + n - half, half, 2)]
        return np.concatenate(keys), np.tile(at, 4)

    def variants(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lines without one word each: hashes, left-out positions and lines."""
        n = self.n[at]
        line = np.repeat(at, n)
        place = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
        start = self.first[line]
        head = self.sums[start + place] - self.sums[start]
        tail = (self.sums[start + self.n[line]] - self.sums[start + place + 1]) * self.down[1]
        rest = self.n[line] - 1
        return mixed((head + tail) * self.down[start] + rest.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), place, line

    def candidates(self, told: pa.Table) -> np.ndarray:
        keys, line = self.halves()
        shared = lookups.known(np.unique(keys), lookups.answers_of(told, 1, np.uint8), keys) > 0
        return np.unique(line[shared])

    def near_keys(self, told: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys that earliest documents are given for: what is offered and what is looked up.

        Kind 0 offers the line itself, 1 offers it without a word, 2 with the place of the missing word.
        """
        at = self.candidates(told)
        without, place, line = self.variants(at)
        tagged = mixed(without + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
        own = self.whole[at]
        salt = np.uint64(0xE7037ED1A0B428DB)
        offered = np.concatenate([own, without ^ salt, tagged])
        wanted = np.concatenate([without, own ^ salt, tagged])
        return offered, np.concatenate([at, line, line]), wanted, np.concatenate([line, at, line])


def _earliest(keys: np.ndarray, notes: np.ndarray, group: np.ndarray) -> np.ndarray:
    first = np.full(len(keys), NO_DOCUMENT)
    np.minimum.at(first, group, notes)
    return first


def _different(keys: np.ndarray, notes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Keys with notes that differ; a note of 0 says that one chunk has different lines by itself."""
    least, most = np.full(len(keys), np.uint64(2**64 - 1)), np.zeros(len(keys), np.uint64)
    np.minimum.at(least, group, notes)
    np.maximum.at(most, group, notes)
    return (least != most).astype(np.uint8) | (least == 0)


def _least(keys: np.ndarray, notes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the least note of each."""
    order = np.argsort(keys, kind="stable")
    keys, notes = keys[order], notes[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.minimum.reduceat(notes, first) if len(first) else notes


def remove_repeated_lines(documents: DataFrame, near_words: int = 8, chunk_bytes: int = lookups.CHUNK_BYTES, carry: str | None = None) -> DataFrame:
    """One row per document of ``documents(doc_id, text)``: its lines, how many went, and what is left.

    Lines are compared by their lower-cased words, without punctuation. A line goes when the same line
    stands in a document with a smaller ``doc_id`` or earlier in its own, or when a line one word edit
    away stands in a document with a smaller ``doc_id`` and both have at least ``near_words`` words
    (``n_near`` counts those). Lines are judged on the input: a chain of edits goes down to its start.

    Lines without words stay. A null text stays null and has no lines. A document with a null ``doc_id`` comes
    last; its lines go when another document has them, but not for a near line. Rows with the same
    ``doc_id`` don't remove each other's lines. The column ``carry`` is returned as it is, others are ignored.
    """
    chunks = lookups.chunk_count(documents, "text", chunk_bytes)
    rows = lookups.carrying(documents, carry)
    parts = lookups.in_chunks(rows, chunks, "doc_id", "text")

    def ask(table: pa.Table) -> pa.Table:
        lines, chunk = _Lines(table, near_words), table["chunk"][0].as_py()
        full = lines.n > 0
        keys, line = lines.halves()
        own = lines.whole[line] | np.uint64(1)
        half, least = _least(keys, own)
        most = ~_least(keys, ~own)[1]
        return pa.concat_tables([
            lookups.packed(0, chunk, *_least(lines.whole[full], lines.owner[full]), chunks),
            lookups.packed(1, chunk, half, np.where(least == most, least, np.uint64(0)), chunks)])

    def ask_near(table: pa.Table, told: pa.Table) -> pa.Table:
        lines = _Lines(table, near_words)
        offered, line, wanted, _ = lines.near_keys(told)
        keys = np.append(offered, wanted)
        owners = np.append(lines.owner[line], np.full(len(wanted), NO_DOCUMENT))
        return lookups.packed(2, lookups.chunk_of([table]) or 0, *_least(keys, owners), chunks)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        lines = _Lines(table, near_words)
        full = np.flatnonzero(lines.n > 0)
        keys = lines.whole[full]
        first = lookups.known(np.unique(keys), lookups.answers_of(told, 0, np.int64), keys)
        gone = np.zeros(len(lines.n), bool)
        gone[full] = first < lines.owner[full]
        order = np.lexsort((full, keys, lines.text[full]))
        same = (keys[order][1:] == keys[order][:-1]) & (lines.text[full][order][1:] == lines.text[full][order][:-1])
        gone[full[order[1:][same]]] = True
        offered, _, wanted, line = lines.near_keys(told)
        earliest = lookups.known(np.unique(np.append(offered, wanted)), lookups.answers_of(told, 2, np.int64), wanted)
        near = np.zeros(len(gone), bool)
        near[line[earliest < lines.owner[line]]] = True
        near &= ~gone
        gone |= near
        count = lambda flags: np.bincount(lines.text[flags], minlength=table.num_rows)
        removed, texts = count(gone), table["text"].to_pylist()
        cuts = np.searchsorted(lines.bounds, lines.offsets)
        for i in np.flatnonzero(removed):
            kept = [lines.data[lines.bounds[j] : lines.bounds[j + 1]].tobytes() for j in range(cuts[i], cuts[i + 1]) if not gone[j]]
            texts[i] = b"".join(kept).removesuffix(b"\n").decode()
        return pa.table({lookups.CARRIED: table[lookups.CARRIED], "doc_id": table["doc_id"], "n_lines": pa.array(count(np.ones(len(gone), bool))), "n_removed": pa.array(removed), "n_near": pa.array(count(near)), "text": pa.array(texts, pa.string())})

    first = lookups.answered(parts.groupBy("chunk").applyInArrow(ask, lookups.QUESTIONS), {0: (np.int64, _earliest), 1: (np.uint64, _different)})
    near = parts.groupBy("chunk").cogroup(first.groupBy("chunk")).applyInArrow(ask_near, lookups.QUESTIONS)
    told = first.unionByName(lookups.answered(near, {2: (np.int64, _earliest)}))
    return parts.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(remove, lookups.with_carried(RESULT, rows)).transform(lookups.named, carry)
