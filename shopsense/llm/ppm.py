"""Prediction by partial matching: how likely each text is under counts of byte contexts.

The model is a trie of the last ``ORDER`` bytes and what followed them in the training texts. A byte
that never followed a context is left to the next shorter one, down to how frequent each byte is. Leaving
costs as much as the context has different followers, and those followers are excluded further down. The
trie is counted from all training texts and stays spread over the cluster: chunks of texts ask for the
bytes they hold. Only the counts of byte pairs, of which there are at most SYMBOLS * SYMBOLS, go to every task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.llm import lookups
from shopsense.llm.words import byte_values, mixed, pieces, slices, split_words, text_bytes

ORDER = 5
SYMBOLS = 257  # the bytes and the end of a text
CHUNK_BYTES = 8_000_000
_BITS = 9
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = pow(_SPREAD, -1, 1 << 64)
_END_TOKEN = 1  # no word has this hash in practice
_WORDS = byte_values(b" \t\n\v\f\r", lower=True)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and text end with its context as one number, and where each text's numbers begin."""
    parts = [_runs_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
    return np.concatenate(parts or [np.zeros(0, np.uint64)]), offsets[:-1] + np.arange(len(offsets) - 1)


def _runs_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    symbols = np.zeros(len(data) + ORDER * (n + 1), np.uint64)
    text = np.repeat(np.arange(n), np.diff(offsets))
    symbols[np.arange(len(data)) + ORDER * (text + 1)] = _LOWER[data] + np.uint64(1)
    runs = np.zeros(len(symbols) - ORDER, np.uint64)
    for k in range(ORDER + 1):
        runs = (runs << np.uint64(_BITS)) | symbols[k : k + len(runs)]
    keep = np.ones(len(runs), bool)
    ends = offsets[1:] + ORDER * np.arange(n)
    for k in range(1, ORDER):
        keep[(ends + k)[ends + k < len(runs)]] = False
    return runs[keep]


class _Texts:
    def __init__(self, table: pa.Table) -> None:
        data, offsets = text_bytes(table["text"])
        self.train = ~table["held_out"].combine_chunks().to_numpy(zero_copy_only=False).astype(bool)
        self.words = split_words(data, offsets, _WORDS)
        runs, self.first = _runs(data, offsets)
        self.codes, self.runs = pd.factorize(runs)
        self.of_run = np.repeat(self.train, np.diff(np.append(self.first, len(runs))))

    def questions(self, chunk: int, buckets: int) -> pa.Table:
        """Distinct words and runs with how often the training texts have them."""
        words = np.append(self.words.hashes, np.full(len(self.train), _END_TOKEN, np.uint64))
        weights = np.append(self.train[self.words.text_of()], self.train)
        keys, group = np.unique(words, return_inverse=True)
        counts = np.bincount(group, weights, len(keys)).astype(np.int64)
        runs = self.runs * np.uint64(_SPREAD)
        seen = np.bincount(self.codes, self.of_run, len(runs)).astype(np.int64)
        order = np.argsort(runs)
        return pa.concat_tables([lookups.packed(0, chunk, keys, counts, buckets), lookups.packed(1, chunk, runs[order], seen[order], buckets)])


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(table["notes"].to_pylist()), np.int64)
    keys, group = np.unique(keys, return_inverse=True)
    return keys, np.bincount(group, counts, len(keys))


def _follows(batches):
    """How often each symbol follows each other one in a partition's texts."""
    counts = np.zeros(SYMBOLS * SYMBOLS, np.int64)
    for batch in pieces(batches):
        data, offsets = text_bytes(batch["text"])
        symbols = np.zeros(len(data) + len(offsets), np.int64)  # an end before each text and after the last
        symbols[np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = _LOWER[data] + np.uint64(1)
        counts += np.bincount(symbols[:-1] * SYMBOLS + symbols[1:], minlength=len(counts))
    pair = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"pair": pa.array(pair.astype(np.int32)), "n": pa.array(counts[pair])})


def pair_counts(texts: DataFrame) -> np.ndarray:
    """Counts of each symbol (column) after each other one (row) in ``texts(text)``."""
    rows = texts.mapInArrow(_follows, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS * SYMBOLS)
    counts[rows["pair"]] = rows["n"]
    return counts.reshape(SYMBOLS, SYMBOLS)


def run_scores(runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each run's last symbol after the others.

    ``runs`` are distinct and hold every run whose context ends in the same two symbols as theirs. ``pairs``
    has the counts of each symbol after each other one in all texts.
    """
    score, open_ = np.zeros(len(runs)), np.ones(len(runs), bool)

    def descend(n: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> None:
        hit, miss = open_ & (n > 0), open_ & (n == 0) & (kinds > 0)
        score[hit] += np.log10(n[hit] / (total + kinds)[hit])
        score[miss] += np.log10(kinds[miss] / (total + kinds)[miss])
        open_[hit] = False

    low = np.uint64((1 << _BITS) - 1)
    symbol, last = (runs & low).astype(np.int64), (runs >> np.uint64(_BITS) & low).astype(np.int64)
    ruled_out = lambda n: 0  # how much of n belongs to followers of the longer context
    longer = 0
    for order in range(ORDER, 1, -1):
        pair = runs & np.uint64((1 << _BITS * (order + 1)) - 1)
        _, first, group = np.unique(pair, return_index=True, return_inverse=True)
        n = np.bincount(group, counts)[group]
        context = np.unique(pair >> np.uint64(_BITS), return_inverse=True)[1]
        followers = np.bincount(context[first], n[first] > 0)[context]
        descend(n, np.bincount(context[first], n[first])[context] - ruled_out(n), followers - longer)
        ruled_out = lambda n, context=context, first=first, seen=n > 0: np.bincount(context[first], (n * seen)[first])[context]
        longer = followers
    n, followers = pairs[last, symbol], (pairs > 0).sum(axis=1)
    descend(n, pairs.sum(axis=1)[last] - ruled_out(n), followers[last] - longer)
    single = pairs.sum(axis=0)
    descend(single[symbol], (single.sum() - (pairs > 0) @ single)[last], (single > 0).sum() - followers[last])
    score[open_] -= np.log10(SYMBOLS - (single > 0).sum()) if open_.any() else 0
    return score


def score_texts(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document of ``documents(doc_id, text, held_out)``: how well the others predict it.

    Texts are lower-cased (A-Z). ``score`` is the model's log10 probability of the text, its end
    included. ``base_score`` is that of its words, and one end, under smoothed word counts. Both learn
    from the rows that are not held out. ``train_tokens`` counts the words and ends there.

    A null text is empty: it has one token, the end. A null ``held_out`` counts as held out. Without
    training texts every byte is equally likely. Other columns are ignored.
    """
    chunks = lookups.chunk_count(documents, "text", chunk_bytes)
    rows = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    parts = lookups.in_chunks(rows, chunks, "doc_id", "text")
    questions = parts.groupBy("chunk").applyInArrow(lambda t: _Texts(t).questions(t["chunk"][0].as_py(), chunks), lookups.QUESTIONS)
    by_key = questions.groupBy("round", "bucket")
    totals = by_key.applyInArrow(_totals, "n double, v double").agg(F.coalesce(F.sum("n"), F.lit(0.0)).alias("n"), F.coalesce(F.sum("v"), F.lit(0.0)).alias("v"))
    pairs = pair_counts(rows.where("not held_out").select("text"))
    trie = by_key.applyInArrow(_by_context(chunks), lookups.QUESTIONS).groupBy("chunk").applyInArrow(_scored(chunks, pairs), lookups.QUESTIONS)
    answers = by_key.cogroup(trie.groupBy("round", "bucket")).applyInArrow(_answers, lookups.ANSWERS)
    scored = parts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_text_scores, RESULT)
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.col("n") + 0.1 * (F.col("v") + 1))
    return scored.crossJoin(F.broadcast(totals)).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.col("n").cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def _totals(table: pa.Table) -> pa.Table:
    """Training tokens of one bucket of words, and how many different ones."""
    counts = _summed(table)[1] if table["round"][0].as_py() == 0 else np.zeros(0)
    return pa.table({"n": [float(counts.sum())], "v": [float((counts > 0).sum())]})


def _by_context(groups: int):
    """Counts of one bucket of runs, packed by a hash of the last two symbols of the context (as ``chunk``)."""

    def dealt(table: pa.Table) -> pa.Table:
        if table["round"][0].as_py() == 0:
            return table.slice(0, 0)
        keys, counts = _summed(table)
        ends = keys * np.uint64(_GATHER) >> np.uint64(_BITS) & np.uint64((1 << 2 * _BITS) - 1)
        group = (mixed(ends + np.uint64(1)) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        kinds, first = np.unique(group[order], return_index=True)
        parts = np.split(order, first[1:])
        return pa.table({
            "round": pa.array([1] * len(kinds), pa.int32()),
            "bucket": pa.array([table["bucket"][0].as_py()] * len(kinds), pa.int32()),
            "chunk": pa.array(kinds),
            "keys": pa.array([keys[at].tobytes() for at in parts], pa.binary()),
            "notes": pa.array([counts[at].astype(np.int64).tobytes() for at in parts], pa.binary()),
        })

    return dealt


def _scored(buckets: int, pairs: np.ndarray):
    def scored(table: pa.Table) -> pa.Table:
        keys, counts = _summed(table)
        return lookups.packed(1, table["chunk"][0].as_py(), keys, run_scores(keys * np.uint64(_GATHER), counts, pairs).astype(np.float32), buckets)

    return scored


def _answers(asked: pa.Table, trie: pa.Table) -> pa.Table:
    if not asked.num_rows:
        return pa.table({"round": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()), "chunk": pa.array([], pa.int32()), "answers": pa.array([], pa.binary())})
    if asked["round"][0].as_py() == 0:
        keys, values = _summed(asked)
    else:
        keys = np.frombuffer(b"".join(trie["keys"].to_pylist()), np.uint64)
        order = np.argsort(keys)
        keys, values = keys[order], np.frombuffer(b"".join(trie["notes"].to_pylist()), np.float32)[order]
    rows = [values[np.searchsorted(keys, np.frombuffer(x, np.uint64))].tobytes() for x in asked["keys"].to_pylist()]
    return asked.select(["round", "bucket", "chunk"]).append_column("answers", pa.array(rows, pa.binary()))


def _text_scores(table: pa.Table, told: pa.Table) -> pa.Table:
    texts = _Texts(table)
    words = np.append(texts.words.hashes, np.uint64(_END_TOKEN))
    counts = lookups.known(np.unique(words), lookups.answers_of(told, 0, np.float64), words)
    bounds = texts.words.bounds
    end = counts[-1]
    known = np.diff(np.append(0, np.cumsum(counts[:-1] > 0))[bounds]) + int(end > 0)
    logs = np.append(np.log10(counts[:-1] + 0.1), 0)
    full = np.diff(bounds) > 0
    log_counts = np.zeros(len(full))
    if full.any():
        log_counts[full] = np.add.reduceat(logs, bounds[:-1][full])
    runs = np.sort(texts.runs * np.uint64(_SPREAD))
    scores = lookups.known(runs, lookups.answers_of(told, 1, np.float32), texts.runs * np.uint64(_SPREAD)).astype(np.float64)
    return pa.table({
        "doc_id": table["doc_id"],
        "held_out": table["held_out"],
        "n_tokens": pa.array(np.diff(bounds) + 1),
        "n_known": pa.array(known),
        "log_counts": pa.array(log_counts + np.log10(end + 0.1)),
        "score": pa.array(np.add.reduceat(scores[texts.codes], texts.first)),
    })
