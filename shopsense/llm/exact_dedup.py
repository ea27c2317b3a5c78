"""Exact copies of texts, found through an index of live digests with a cuckoo filter in front.

The index is a table with one row per bucket of digests: the bucket's filter and its content, which is the
SHA-256 of each text held, with the id of its newest document and its number of copies. The filter answers most
questions about new texts; what it takes for known is compared with the content. Digests can be taken
out again, and a filter that is full is built anew, twice as large, from the stored digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsense.llm.components import stored

INDEX = "bucket int, filter binary, digests binary, ids binary, copies binary"
NO_ID = -(2**63)  # stands for a null doc_id, below all others
DIGESTS_A_BUCKET = 5000
_SLOTS = 4
_KICKS = 200
_LOWER = "abcdefghijklmnopqrstuvwxyz"


class CuckooFilter:
    """Set of digests held as 16-bit fingerprints, each in one of two places. May say yes wrongly, never no."""

    def __init__(self, places: int = 64, slots: bytes | None = None):
        """Empty with a power of two of ``places``, or as ``packed`` before."""
        held = np.frombuffer(slots, np.uint16).reshape(-1, _SLOTS).tolist() if slots else [[] for _ in range(places)]
        self.places = [[x for x in place if x] for place in held]

    def _where(self, digest: bytes) -> tuple[int, int]:
        print_ = int.from_bytes(digest[:2]) or 1
        return print_, int.from_bytes(digest[2:10]) % len(self.places)

    def _other(self, print_: int, place: int) -> int:
        return place ^ (print_ * 0x5BD1E995 % len(self.places))

    def __contains__(self, digest: bytes) -> bool:
        print_, place = self._where(digest)
        return print_ in self.places[place] or print_ in self.places[self._other(print_, place)]

    def insert(self, digest: bytes) -> bool:
        """False if no room was found; the filter must then be built anew."""
        print_, place = self._where(digest)
        if len(self.places[place]) >= _SLOTS:
            place = self._other(print_, place)
        for kick in range(_KICKS):
            slots = self.places[place]
            if len(slots) < _SLOTS:
                slots.append(print_)
                return True
            slots[kick % _SLOTS], print_ = print_, slots[kick % _SLOTS]
            place = self._other(print_, place)
        return False

    def delete(self, digest: bytes) -> None:
        """Take out a digest that was inserted."""
        print_, place = self._where(digest)
        self.places[place if print_ in self.places[place] else self._other(print_, place)].remove(print_)

    def packed(self) -> bytes:
        return np.array([place + [0] * (_SLOTS - len(place)) for place in self.places], np.uint16).tobytes()


class Bucket:
    """One bucket of the index: ``live`` has the newest id and the number of copies of each digest."""

    def __init__(self, row: dict | None = None):
        self.live: dict[bytes, tuple[int, int]] = {}
        self.filter = CuckooFilter(slots=row["filter"] if row else None)
        if row:
            digests = [row["digests"][i : i + 32] for i in range(0, len(row["digests"]), 32)]
            held = zip(np.frombuffer(row["ids"], np.int64).tolist(), np.frombuffer(row["copies"], np.int64).tolist(), strict=True)
            self.live = dict(zip(digests, held, strict=True))

    def add(self, digest: bytes, newest: int, copies: int) -> None:
        if digest in self.filter and digest in self.live:
            held, n = self.live[digest]
            self.live[digest] = max(held, newest), n + copies
            return
        self.live[digest] = newest, copies
        if not self.filter.insert(digest):
            self._resize()

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and self.live.pop(digest, None):
            self.filter.delete(digest)

    def _resize(self) -> None:
        places = len(self.filter.places)
        full = True
        while full:
            places *= 2
            self.filter = CuckooFilter(places)
            full = not all(self.filter.insert(digest) for digest in self.live)

    def row(self, bucket: int) -> pa.Table:
        values = np.array(list(self.live.values()), np.int64).reshape(-1, 2)
        packed = [self.filter.packed(), b"".join(self.live), values[:, 0].tobytes(), values[:, 1].tobytes()]
        return pa.table([pa.array([bucket], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)], names=["bucket", "filter", "digests", "ids", "copies"])


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased, as 32 bytes; null is an empty text."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), _LOWER.upper(), _LOWER), 256))


def empty_index(documents: DataFrame) -> DataFrame:
    return documents.sparkSession.createDataFrame([], INDEX)


def update_index(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """The index after ``digests(digest binary, newest long, copies long)``.

    Zero copies take a digest out, after all that is added; its text then counts as new. An index keeps the
    number of buckets it was built with.
    """

    def updated(key: tuple[pa.Scalar], before: pa.Table, new: pa.Table) -> pa.Table:
        bucket = Bucket(before.to_pylist()[0] if before.num_rows else None)
        rows = list(zip(*(new[c].to_pylist() for c in ("digest", "newest", "copies")), strict=True))
        for digest, newest, copies in rows:
            if copies:
                bucket.add(digest, newest, copies)
        for digest, _, copies in rows:
            if not copies:
                bucket.remove(digest)
        return bucket.row(key[0].as_py())

    of = F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")
    return index.groupBy("bucket").cogroup(digests.withColumn("bucket", of).groupBy("bucket")).applyInArrow(updated, INDEX)


def live_digests(index: DataFrame) -> DataFrame:
    """``(digest, newest, copies)`` of all texts in an index."""

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digests, ids, copies in zip(*(batch[c] for c in ("digests", "ids", "copies")), strict=True):
                digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(digests.as_py()) // 32, [None, digests.as_buffer()])
                numbers = [pa.array(np.frombuffer(x.as_buffer(), np.int64)) for x in (ids, copies)]
                yield pa.record_batch([digests.cast(pa.binary()), *numbers], names=["digest", "newest", "copies"])

    return index.select("digests", "ids", "copies").mapInArrow(unpacked, "digest binary, newest long, copies long")


def find_exact_copies(documents: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical after A-Z are lower-cased; of equal ones, the row with the largest
    ``doc_id`` is kept. Null counts as an empty text, and a null ``doc_id`` as smaller than any other. Rows
    repeated with one id count each in ``group_size`` and are kept or dropped together. Other columns are ignored.

    Rows arrive in about as many batches as a batch has rows. A batch hands each digest to the index once and
    gets one answer for it, so a text that a third of all rows have is no hot key.
    """
    rows = stored(documents.select("doc_id", text_digest("text").alias("digest")), "digests")
    count = rows.count()
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(max(64, math.isqrt(count)))))
    newest = F.max(F.coalesce("doc_id", F.lit(NO_ID))).alias("newest")
    arrivals = rows.groupBy("batch", "digest").agg(newest, F.count("*").alias("copies"))
    index = update_index(empty_index(documents), arrivals.drop("batch"), max(8, count // DIGESTS_A_BUCKET))
    answers = arrivals.select("batch", "digest").join(live_digests(index), "digest")
    keep = F.nullif("newest", F.lit(NO_ID))
    return rows.join(answers, ["batch", "digest"]).select(
        "doc_id", keep.alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
