"""Documents with similar sets of word runs: MinHash candidates, Bayesian pruning, exact check.

Copies of a text are compared once. Texts that agree in a band of MinHash values are candidates.
Their values are compared a few at a time; a pair is dropped as soon as, given the matches so far, it
is too unlikely to reach the threshold. What is left is joined into families, and the pairs of each
family are checked on the whole sets. Pairs are made and counted inside tasks, in blocks of a
limited size, and never become rows.
"""

from __future__ import annotations

import functools
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.llm.blocks import blocks_of, in_blocks, with_total
from shopsense.llm.components import components, roots, stored
from shopsense.llm.words import ALPHANUMERIC, mixed, pieces, slices, split_words, text_bytes, window_hashes

VALUES, BAND = 64, 4
STEP = 16
TOLERANCE = 1e-6
_A, _B = mixed(np.arange(1, VALUES + 1, dtype=np.uint64)), mixed(np.arange(1001, 1001 + VALUES, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and where each text's begin. A shorter text is one run."""
    words = split_words(*text_bytes(texts), ALPHANUMERIC)
    keep = words.left() >= size
    runs = np.zeros(len(keep), np.uint64)
    if keep.any():
        long_runs = window_hashes(words.hashes, size)
        runs[: len(long_runs)] = long_runs
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        a, b = words.bounds[i : i + 2]
        runs[a], keep[a] = window_hashes(words.hashes[a:b], b - a)[0], True
    return runs[keep], np.append(0, np.cumsum(keep))[words.bounds]


def minhashes(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The values of each text; those without runs have zeros."""
    out = np.zeros((len(bounds) - 1, VALUES), np.uint32)
    for first, last in slices(bounds, 100_000):
        full = np.flatnonzero(np.diff(bounds[first : last + 1])) + first
        if len(full):
            part, at = runs[bounds[first] : bounds[last]], bounds[full] - bounds[first]
            for k in range(VALUES):
                out[full, k] = np.minimum.reduceat(((part ^ _A[k]) * _B[k]) >> np.uint64(32), at)
    return out


@functools.cache
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """Matches needed after each step of values for a chance of ``tolerance`` to reach the threshold.

    With any similarity equally likely beforehand, the chance after m of n matches is that of at most m
    successes in n + 1 trials.
    """
    needed = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def likely_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose values leave a chance to reach the threshold."""
    needed = least_matches(threshold)
    matches = np.zeros((len(left), len(right)), np.uint8)
    for k in range(STEP):
        matches += left[:, k, None] == right[None, :, k]
    a, b = np.nonzero(matches >= needed[0])
    count = matches[a, b].astype(np.int64)
    for step in range(1, VALUES // STEP):
        for k in range(step * STEP, (step + 1) * STEP):
            count += left[a, k] == right[b, k]
        keep = count >= needed[step]
        a, b, count = a[keep], b[keep], count[keep]
    return a, b


def _values(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["values"].to_pylist()), np.uint32).reshape(-1, VALUES)


def _forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs connect, at most one per row."""
    label = roots(a, b, len(nodes))
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def _likely_links(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        nodes, values, found = table["copy"].to_numpy(), _values(table), []
        for left, right in blocks_of(table):
            a, b = likely_pairs(values[left], values[right], threshold)
            found.append((left[a], right[b]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table(dict(zip("ab", _forest(nodes, a, b), strict=True)))

    return links


def _exact_links(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        nodes, values, copies = table["copy"].to_numpy(), _values(table), table["copies"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["runs"]]
        size, weight, found = np.array([len(x) for x in sets]), np.zeros(len(nodes), np.int64), []
        for left, right in blocks_of(table):
            a, b = likely_pairs(values[left], values[right], threshold)
            a, b = left[a], right[b]
            keep = (nodes[a] != nodes[b]) & (np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b]))
            a, b = a[keep], b[keep]
            common = _common(sets, a, b)
            keep = common >= threshold * (size[a] + size[b] - common) - 1e-9
            a, b = a[keep], b[keep]
            np.add.at(weight, a, copies[b])
            if left is not right:
                np.add.at(weight, b, copies[a])
            found.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        label = roots(a, b, len(nodes))
        return pa.table({"a": nodes, "b": nodes[label], "links": weight})

    return links


def _common(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of common elements of each pair of sets, one left set at a time."""
    out = np.zeros(len(a), np.int64)
    order = np.argsort(a, kind="stable")
    for pairs in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else []:
        own, others = sets[a[pairs[0]]], [sets[i] for i in b[pairs]]
        flat = np.concatenate(others)
        place = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        out[pairs] = np.add.reduceat(own[place] == flat, np.append(0, np.cumsum([len(x) for x in others])[:-1]))
    return out


def _signatures(size: int):
    def signatures(batches):
        for batch in pieces(batches):
            runs, bounds = shingles(batch["text"], size)
            values = minhashes(runs, bounds)
            full = np.diff(bounds) > 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "copy": batch["copy"],
                "values": pa.array([v.tobytes() if f else None for v, f in zip(values, full, strict=True)], pa.binary()),
                "bands": pa.array(list(_bands(values)), pa.list_(pa.int64()))})

    return signatures


def _bands(values: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(values), VALUES // BAND), np.uint64)
    for k in range(BAND):
        keys = mixed(keys * np.uint64(31) + values[:, k::BAND] + np.arange(VALUES // BAND, dtype=np.uint64) * np.uint64(1 << 33))
    return keys.view(np.int64)


def _sets(size: int):
    def sets(batches):
        for batch in pieces(batches):
            runs, bounds = shingles(batch["text"], size)
            own = [np.unique(runs[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({**{c: batch[c] for c in ("copy", "family", "copies", "values")}, "runs": pa.array(own, pa.binary())})

    return sets


def join_similar(documents: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """One row per document of ``documents(doc_id, text)``: how many are similar, and its class.

    Two documents are linked when the Jaccard similarity of their sets of ``words`` consecutive lower-cased words
    is at least ``threshold``. ``n_links`` counts the other documents linked directly, copies included.
    ``class_id`` is the smallest id reachable by links. ``kept`` marks one row of each class: the one with
    that id, or one of them if the id occurs again. ``copy`` is a hash of the text.

    A text of fewer words is one run. A text without words, or null, is linked with nothing. Null
    ids come last; a class of null ids alone has a null id. Other columns are ignored.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    signed = stored(rows.mapInArrow(_signatures(words), "doc_id long, copy long, values binary, bands array<long>"), "signatures")
    texts = signed.where("values is not null").groupBy("copy").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.min("values").alias("values"), F.min("bands").alias("bands"))
    texts = stored(texts, "texts")

    keys = texts.select("copy", F.explode("bands").alias("band"))
    groups = keys.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("copy", F.lit(1)).cast("decimal(38,0)")).alias("content")).where("n > 1")
    groups = groups.groupBy("n", "content").agg(F.min("band").alias("band"))  # the same texts meet once, not in every band
    members = stored(keys.join(groups.select("band"), "band"), "members")
    blocks = in_blocks(members, "band", "copy").join(texts.select("copy", "values"), "copy")
    likely = blocks.groupBy("task").applyInArrow(_likely_links(threshold), "a long, b long")
    families = components(likely).select(F.col("node").alias("copy"), F.col("component").alias("family"))

    chosen = stored(texts.select("copy", "first", "copies", "values").join(families, "copy"), "families")
    sources = rows.alias("r").join(chosen.alias("c"), (F.col("r.copy") == F.col("c.copy")) & F.col("r.doc_id").eqNullSafe(F.col("c.first")))
    sets = sources.select("text", "c.copy", "family", "copies", "values").mapInArrow(_sets(words), "copy long, family long, copies long, values binary, runs binary")
    sets = stored(sets.dropDuplicates(["copy"]), "sets")
    checked = in_blocks(sets, "family", "copy").groupBy("task").applyInArrow(_exact_links(threshold), "a long, b long, links long")
    checked = stored(checked, "checked")
    classes = components(checked.select("a", "b"))

    links = checked.groupBy(F.col("a").alias("copy")).agg(F.sum("links").alias("links"))
    told = texts.select("copy", "first", "copies").join(links, "copy", "left").join(classes.withColumnRenamed("node", "copy"), "copy", "left")
    told = told.withColumn("component", F.coalesce("component", "copy"))
    told = with_total(told, "component", "copy", "leader", F.min(F.struct(F.col("first").isNull(), "first", "copy")), F.min)
    told = told.select("copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("leader.first").alias("class_id"), (F.col("leader.copy") == F.col("copy")).alias("leads"))
    alone = F.col("alone")
    return signed.select("doc_id", "copy", F.col("values").isNull().alias("alone")).join(told, "copy", "left").select(
        "doc_id",
        F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        (alone | (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id")))).alias("kept"),
        "copy",
    )
