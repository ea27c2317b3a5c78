"""Near-equal vectors, found by searching a pruned neighbour graph.

Vectors of a label are dealt to the shards of their two nearest centres, so shards overlap. Each shard links
every vector to near ones in different directions. A vector's links from all shards are put together,
and each vector is searched for from the shard's medoid: first greedily towards it, then outwards as long as
vectors within range turn up. Every link is checked in double precision. A sample is compared with
all vectors, and the search is widened as long as it misses too much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.llm.blocks import blocks_of, in_blocks, with_total
from shopsense.llm.components import components, roots, stored

SHARD = 700  # vectors that a centre is meant for
CENTRES = 2000  # at most about; shards beyond grow and are searched in blocks
DEGREE, CANDIDATES = 16, 40
SLACK = 1.2  # how much nearer a neighbour must be to make a link superfluous
AUDITED, RECALL = 200, 0.95
WIDEST = 32  # shards a vector is put into at most; each doubling doubles the work
UNSEEN = -2.0


def _unit_vectors(batches):
    """Vectors of length one; null for those that can't be compared."""
    for batch in batches:
        units = []
        for vector in batch["embedding"].to_pylist():
            v = np.array([np.nan if x is None else x for x in vector or []], np.float64)
            top = np.abs(v).max() if len(v) and np.isfinite(v).all() else 0
            units.append((v / top / np.linalg.norm(v / top)).tobytes() if top > 0 else None)
        yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("vec_id", "label", "copy")} | {"unit": pa.array(units, pa.binary())})


def _matrix(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.float64) for x in column.to_pylist()]


def _sharded(centres: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]], overlap: int):
    """Give each vector the shards of its nearest centres with its label and number of dimensions."""

    def shards(batches):
        for batch in batches:
            units = _matrix(batch["unit"])
            kinds = [(label, len(u)) for label, u in zip(batch["label"].to_pylist(), units, strict=True)]
            near = [[-1 - abs(hash(kind))] for kind in kinds]
            for kind in set(kinds) & set(centres):
                rows = [i for i, k in enumerate(kinds) if k == kind]
                ids, points = centres[kind]
                order = np.argsort(-(np.stack([units[i] for i in rows]) @ points.T), axis=1, kind="stable")[:, :overlap]
                for i, best in zip(rows, order, strict=True):
                    near[i] = sorted(ids[best].tolist())
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("copy", "copies", "unit")} | {"shards": pa.array(near, pa.list_(pa.int64()))})

    return shards


def pruned_neighbours(points: np.ndarray) -> np.ndarray:
    """For each point up to DEGREE others (-1: none), none much nearer to a chosen one than to the point."""
    n = len(points)
    near = points @ points.T
    np.fill_diagonal(near, UNSEEN)
    k = min(CANDIDATES, n - 1)
    if k < 1:
        return np.full((n, 1), -1)
    pool = np.argpartition(-near, k - 1, axis=1)[:, :k]
    far = np.random.default_rng(0).integers(0, n, (n, 8))  # some far ones keep the graph in one piece
    pool = np.concatenate([pool, far], axis=1)
    rows = np.arange(n)
    distance = np.sqrt(np.maximum(0, 2 - 2 * near[rows[:, None], pool]))
    distance[pool == rows[:, None]] = np.inf
    out = np.full((n, DEGREE), -1)
    for slot in range(DEGREE):
        best = np.argmin(distance, axis=1)
        live = np.isfinite(distance[rows, best])
        chosen = pool[rows, best]
        out[live, slot] = chosen[live]
        between = np.sqrt(np.maximum(0, 2 - 2 * near[chosen[:, None], pool]))
        distance[(SLACK * between <= distance) | (pool == chosen[:, None])] = np.inf
    return out


def range_search(points: np.ndarray, links: np.ndarray, threshold: float, steps: int) -> np.ndarray:
    """Cosines of every point with those met on its search; UNSEEN for the others."""
    n = len(points)
    seen = np.full((n, n), UNSEEN)
    opened = np.zeros((n, n), bool)
    medoid = int(np.argmax(points @ points.mean(axis=0)))

    def look(query: np.ndarray, at: np.ndarray) -> None:
        """Compare queries with the neighbours of a point each."""
        opened[query, at] = True
        for a in range(0, len(query), 20_000):
            q, v = np.repeat(query[a : a + 20_000], links.shape[1]), links[at[a : a + 20_000]].ravel()
            q, v = q[v >= 0], v[v >= 0]
            new = np.unique((q * n + v)[seen[q, v] == UNSEEN])
            seen[new // n, new % n] = np.einsum("ij,ij->i", points[new // n], points[new % n])

    everyone = np.arange(n)
    for start in (np.full(n, medoid), everyone):
        seen[everyone, start] = np.einsum("ij,ij->i", points, points[start])
    for _ in range(min(steps, n)):
        open_ = np.where(opened, UNSEEN, seen)
        best = np.argmax(open_, axis=1)
        live = open_[everyone, best] > UNSEEN
        look(everyone[live], best[live])
    while True:
        query, at = np.nonzero((seen >= threshold) & ~opened)
        if not len(query):
            return seen
        look(query, at)


def _graph(table: pa.Table) -> pa.Table:
    """Links of each vector within the blocks of a task."""
    ids, units, found = table["copy"].to_numpy(), _matrix(table["unit"]), {}
    for left, right in blocks_of(table):
        rows = left if left is right else np.concatenate([left, right])
        for i, near in zip(rows, pruned_neighbours(np.stack([units[r] for r in rows])), strict=True):
            found.setdefault(ids[i], []).append(ids[rows[near[near >= 0]]])
    return pa.table({"copy": pa.array(list(found), pa.int64()), "near": pa.array([np.concatenate(x) for x in found.values()], pa.list_(pa.int64()))})


def _links(threshold: float, steps: int):
    def links(table: pa.Table) -> pa.Table:
        ids, units, copies = table["copy"].to_numpy(), _matrix(table["unit"]), table["copies"].to_numpy()
        near, shard, shards = table["near"].to_pylist(), table["shard"].to_numpy(), table["shards"].to_pylist()
        weight, found = np.zeros(len(ids), np.int64), [(np.zeros(0, int),) * 2]
        for left, right in blocks_of(table):
            rows = left if left is right else np.concatenate([left, right])
            place = {v: i for i, v in enumerate(ids[rows].tolist())}
            here = [sorted({place[v] for v in near[r] if v in place}) for r in rows]
            graph = np.full((len(rows), max(1, *map(len, here))), -1)
            for i, others in enumerate(here):
                graph[i, : len(others)] = others
            hit = range_search(np.stack([units[r] for r in rows]), graph, threshold, steps) >= threshold
            a, b = np.nonzero(np.triu(hit | hit.T, 1))
            if left is not right:
                apart = (a < len(left)) != (b < len(left))
                a, b = a[apart], b[apart]
            a, b = rows[a], rows[b]
            first = np.array([min(set(shards[i]) & set(shards[j])) == shard[i] for i, j in zip(a, b, strict=True)], bool)  # in one of their shards only
            a, b = a[first], b[first]
            np.add.at(weight, a, copies[b])
            np.add.at(weight, b, copies[a])
            found.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"a": ids, "b": ids[roots(a, b, len(ids))], "links": weight})

    return links


def _centres(points: DataFrame) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """About one vector in SHARD, chosen by hash, at most about CENTRES, by label and dimensions."""
    share = min(1 / SHARD, CENTRES / max(1, points.count()))
    rows = points.where(F.pmod(F.xxhash64("copy", F.lit(2)), F.lit(1_000_000)) < int(share * 1_000_000)).select("copy", "label", "unit").orderBy("copy").limit(2 * CENTRES).collect()
    found: dict = {}
    for i, row in enumerate(rows):
        unit = np.frombuffer(row.unit, np.float64)
        found.setdefault((row.label, len(unit)), []).append((i, unit))
    return {kind: (np.array([i for i, _ in own]), np.stack([u for _, u in own])) for kind, own in found.items()}


def audited_recall(points: DataFrame, checked: DataFrame, threshold: float) -> float:
    """Share of the links of AUDITED vectors, among all vectors, that the search found."""
    links = checked.groupBy(F.col("a").alias("copy")).agg(F.sum("links").alias("links"))
    rows = points.join(links, "copy").orderBy(F.xxhash64("copy", F.lit(4))).limit(AUDITED).select("copy", "label", "unit", "links").collect()
    asked = [(r.copy, r.label, np.frombuffer(r.unit, np.float64)) for r in rows]

    def count(batches):
        for batch in batches:
            units, labels = _matrix(batch["unit"]), batch["label"].to_numpy()
            ids, copies = batch["copy"].to_numpy(), batch["copies"].to_numpy()
            size, total = np.array([len(u) for u in units]), 0
            for copy, label, unit in asked:
                same = np.flatnonzero((labels == label) & (size == len(unit)) & (ids != copy))
                if len(same):
                    total += int(copies[same][np.stack([units[i] for i in same]) @ unit >= threshold].sum())
            yield pa.RecordBatch.from_pydict({"links": pa.array([total])})

    true = points.select("copy", "label", "unit", "copies").mapInArrow(count, "links long").agg(F.sum("links")).first()[0] or 0
    return sum(r.links for r in rows) / true if true else 1.0


def link_near_vectors(vectors: DataFrame, threshold: float = 0.98, overlap: int = 2, steps: int = 12) -> DataFrame:
    """One row per vector of ``vectors(vec_id, embedding, label)``: how many are near, and its component.

    Two vectors are linked when their labels are equal and their cosine is at least ``threshold``. ``n_links``
    counts the others linked directly, ``component_id`` is the smallest id reachable, and ``kept`` says that it is
    the vector's own.

    A null label links with nothing, and neither does a vector that is null, empty, zero or has null or infinite parts.
    A search that misses over one link in twenty even at its widest fails and says so.
    Vectors of different length aren't compared. Rows with the same id are vectors of their own. Equal
    vectors are compared once. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"), F.xxhash64("label", "embedding").alias("copy"))
    units = stored(rows.mapInArrow(_unit_vectors, "vec_id long, label long, copy long, unit binary"), "units")
    usable = F.col("unit").isNotNull() & F.col("label").isNotNull()
    points = units.where(usable).groupBy("copy").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.min("label").alias("label"), F.min("unit").alias("unit"))
    points = stored(points, "points")
    centres = _centres(points)
    while True:
        dealt = points.mapInArrow(_sharded(centres, overlap), "copy long, copies long, unit binary, shards array<long>")
        blocks = stored(in_blocks(dealt.withColumn("shard", F.explode("shards")), "shard", "copy"), "blocks")
        graph = blocks.groupBy("task").applyInArrow(_graph, "copy long, near array<long>").groupBy("copy").agg(F.flatten(F.collect_list("near")).alias("near"))
        checked = stored(blocks.join(graph, "copy").groupBy("task").applyInArrow(_links(threshold, steps), "a long, b long, links long"), "near")
        recall = audited_recall(points, checked, threshold)
        if recall >= RECALL:
            break
        if overlap >= WIDEST:
            raise RuntimeError(f"The widest search finds {recall:.2f} of the near vectors; {RECALL} are needed")
        overlap, steps = 2 * overlap, 2 * steps
    links = checked.groupBy(F.col("a").alias("copy")).agg(F.sum("links").alias("links"))
    parts = components(checked.select("a", "b")).withColumnRenamed("node", "copy")
    told = points.select("copy", "first", "copies").join(links, "copy", "left").join(parts, "copy", "left").withColumn("component", F.coalesce("component", "copy"))
    told = with_total(told, "component", "copy", "least", F.min("first"), F.min)
    told = told.select("copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "least")
    return units.select("vec_id", "copy", usable.alias("usable")).join(told, "copy", "left").select(
        "vec_id",
        F.when(F.col("usable"), F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("usable"), F.col("least")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
