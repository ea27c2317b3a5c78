"""Questions that chunks of rows ask about keys, answered from all chunks.

Rows are dealt into chunks. Each chunk sends every distinct key once, packed into one row per
bucket of keys, and gets one answer per key back in the same order. However often a key occurs,
no bucket sees it more than once per chunk, so no key is hot. All steps are ordinary grouped and
co-grouped operations in one query: Spark shuffles the chunks once and reuses that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 4_000_000
CARRIED = "_carried"
QUESTIONS = "round int, bucket int, chunk int, keys binary, notes binary"
ANSWERS = "round int, bucket int, chunk int, answers binary"


def chunk_count(frame: DataFrame, text: str, chunk_bytes: int = CHUNK_BYTES) -> int:
    size = frame.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(4, -(-size // chunk_bytes))


def in_chunks(frame: DataFrame, chunks: int, *by: str) -> DataFrame:
    """Add the chunk of each row, dealt by a hash of the columns ``by``."""
    return frame.withColumn("chunk", F.pmod(F.xxhash64(*by), F.lit(chunks)).cast("int"))


def carrying(frame: DataFrame, column: str | None) -> DataFrame:
    """Id and text of each row, and one more column to be returned with the result."""
    return frame.select("doc_id", "text", (F.col(column) if column else F.lit(0)).alias(CARRIED))


def with_carried(schema: str, rows: DataFrame) -> StructType:
    return StructType([rows.schema[CARRIED], *StructType.fromDDL(schema)])


def named(result: DataFrame, column: str | None) -> DataFrame:
    return result.withColumnRenamed(CARRIED, column) if column else result.drop(CARRIED)


def packed(round_: int, chunk: int, keys: np.ndarray, notes: np.ndarray, buckets: int) -> pa.Table:
    """One question per bucket. Keys are distinct and sorted; buckets are ranges of them."""
    place = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(place, np.arange(buckets + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "round": pa.array(np.full(len(full), round_, np.int32)),
        "bucket": pa.array(full.astype(np.int32)),
        "chunk": pa.array(np.full(len(full), chunk, np.int32)),
        "keys": pa.array([keys[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
        "notes": pa.array([notes[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
    })


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Values of all packed rows and how many each row has."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), np.array([len(x) for x in parts], np.int64)


def answered(questions: DataFrame, combine: dict[int, tuple[type, Callable]]) -> DataFrame:
    """Answer each bucket. ``combine`` has, by round, the type of the notes and a function.

    It is called as ``function(keys, notes, group)``: the distinct keys, all notes, and which key each
    note belongs to. It returns an array with one answer per key; answers may be byte strings.
    """

    def answer(table: pa.Table) -> pa.Table:
        note, function = combine[table["round"][0].as_py()]
        keys, sizes = _joined(table["keys"], np.uint64)
        notes, _ = _joined(table["notes"], note)
        distinct, group = np.unique(keys, return_inverse=True)
        answers = function(distinct, notes, group)[group]
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        pack = b"".join if answers.dtype == object else np.ndarray.tobytes
        rows = [pack(answers[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return table.select(["round", "bucket", "chunk"]).append_column("answers", pa.array(rows, pa.binary()))

    return questions.groupBy("round", "bucket").applyInArrow(answer, ANSWERS)


def answers_of(table: pa.Table, round_: int, kind: type) -> np.ndarray:
    """Answers of one round to a chunk's sorted distinct keys."""
    table = table.filter(pa.compute.equal(table["round"], round_)).sort_by("bucket")
    return _joined(table["answers"], kind)[0]


def chunk_of(tables: Iterable[pa.Table]) -> int | None:
    return next((t["chunk"][0].as_py() for t in tables if t.num_rows), None)


def known(keys: np.ndarray, answers: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The answer for each wanted key, all of which were asked."""
    return answers[np.searchsorted(keys, wanted)] if len(keys) else np.zeros(len(wanted), answers.dtype)
