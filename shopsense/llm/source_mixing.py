"""Mixing of sources to target weights, with a limit on how often a text is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4096  # a source is ordered in this many parts


def source_targets(sizes: DataFrame, max_epochs: float) -> DataFrame:
    """Targets of ``sizes(source, source_size, weight)``, one row per source.

    All sources together keep their size. Each gets its share by weight, but at most ``max_epochs``
    times its own size. What is above goes to the others by weight, until none is above: in the order of
    limit by weight, the level that the rest would get rises while sources are below it and falls after,
    so the highest is the one to fill to.
    """
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levels = sizes.withColumn("limit", max_epochs * F.col("source_size")).withColumn("level", level)
    reached = F.max("level").over(everything)
    return levels.withColumn("target", F.least("limit", F.coalesce(reached, F.lit(0.0)) * F.col("weight"))).drop("limit", "level")


def cyclic_weights(sources: DataFrame, *weights: int) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """Each row of ``documents`` with how many of its words the mix takes.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (of its source) and ``taken``. A source
    is taken whole as often as its target allows. The rest comes from documents in a seeded order, the last of
    them in part, so that each source's words sum up to its rounded target.

    The order depends on id, text and seed only, so reruns agree and no source is sorted in one task:
    documents fall into parts by their place in the order, and only sums of parts meet.

    A null text has no words and is never taken. Null is a source like others. Repeated rows are taken
    one by one. Columns of ``documents`` with the names of the added ones are replaced.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = documents.drop("size", "source_size", "target", "taken").withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        "_place": place,
        "_part": F.pmod(F.shiftrightunsigned(place, 32), F.lit(PARTS)).cast("int"),
    })
    parts = rows.groupBy("source", "_part").agg(F.sum("size").alias("_size"))
    by_source = Window.partitionBy("source")
    earlier = by_source.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(cyclic_weights(sizes, *weights), max_epochs)
    same = F.col("p.source").eqNullSafe(F.col("t.source"))
    told = (parts.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).alias("p").join(targets.alias("t"), same)
            .select(F.col("p.source").alias("_source"), F.col("_part").alias("_told"), "_before", "source_size", "target"))
    inside = Window.partitionBy("source", "_part").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    whole = F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round("target").cast("long") - whole * F.col("source_size") - F.col("_before") - F.col("_inside")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return (placed.join(told, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_told")))
            .withColumn("taken", taken.cast("long"))
            .drop("_place", "_part", "_inside", "_source", "_told", "_before"))
