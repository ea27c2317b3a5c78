"""Places, mean ranks and quartiles inside groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsense.session import checkpoint_root


def with_total_before(rows: DataFrame, groups: list[str], order: list[Column], weight: Column, name: str, ranges: int | None = None) -> DataFrame:
    """Add the sum of ``weight`` over the rows that stand before each row in its group.

    All rows are dealt into sorted ranges, so a large group lies in several. Sums of whole ranges are added up
    per group, and each range adds up its own rows. ``order`` must leave no ties; groups aren't null. The dealt
    rows are checkpointed, since both steps must see the same ranges.
    """
    checkpoint_root(rows.sparkSession)
    keys = [*groups, *order]
    dealt = rows.repartitionByRange(ranges, *keys) if ranges else rows.repartitionByRange(*keys)
    dealt = dealt.withColumns({"_range": F.spark_partition_id(), "_weight": weight}).checkpoint()
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("_range", *groups).agg(F.sum("_weight").alias("_sum"))
               .select("_range", *groups, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_inside", F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
            .join(offsets, ["_range", *groups]).withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_range", "_weight", "_inside", "_offset"))


def with_places(rows: DataFrame, groups: list[str], order: list[Column], name: str, ranges: int | None = None) -> DataFrame:
    """Add each row's place in its group, from 1."""
    return with_total_before(rows, groups, order, F.lit(1), name, ranges).withColumn(name, (F.col(name) + 1).cast("long"))


def mean_ranks(counts: DataFrame, groups: list[str], value: str, name: str, ranges: int | None = None) -> DataFrame:
    """Ranks of ``counts(*groups, value, n)``, one row per distinct value; equal values take the mean of their ranks."""
    before = with_total_before(counts, groups, [F.col(value)], F.col("n"), "_before", ranges)
    return before.select(*groups, value, (F.col("_before") + (F.col("n") + 1) / 2).alias(name))


def rank_correlations(pairs: DataFrame, groups: list[str], ranges: int | None = None) -> DataFrame:
    """Spearman's correlation of ``x`` and ``y`` per group, with the number of rows as ``n``.

    Equal pairs are counted first, so the rest works on distinct pairs of values. Null if either side
    has one value only.
    """
    checkpoint_root(pairs.sparkSession)
    counts = pairs.groupBy(*groups, "x", "y").agg(F.count("*").alias("n")).checkpoint()
    for side in "xy":
        of_side = counts.groupBy(*groups, side).agg(F.sum("n").alias("n"))
        counts = counts.join(mean_ranks(of_side, groups, side, f"r{side}", ranges), [*groups, side])
    total = lambda a, b: F.sum(F.col("n") * F.col(a) * F.col(b))
    sums = counts.groupBy(*groups).agg(F.sum("n").alias("n"), total("rx", "ry").alias("xy"), total("rx", "rx").alias("xx"), total("ry", "ry").alias("yy"))
    # The mean of all ranks is (n + 1) / 2, ties or not.
    centre = F.col("n") * ((F.col("n") + 1) / 2) ** 2
    found = F.try_divide(F.col("xy") - centre, F.sqrt((F.col("xx") - centre) * (F.col("yy") - centre)))
    return sums.select(*groups, "n", F.when(F.abs(found) < 1e-12, 0.0).when(found.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))).alias("correlation"))


def quartile_limits(readings: DataFrame, groups: list[str], value: str, factor: float, ranges: int | None = None) -> DataFrame:
    """``low`` and ``high`` per group: ``factor`` times the span of the quartiles below and above them.

    Quartiles are exact, interpolated between neighbours, and read off the counts of distinct values.
    """
    counts = readings.groupBy(*groups, value).agg(F.count("*").alias("n"))
    placed = with_total_before(counts, groups, [F.col(value)], F.col("n"), "_before", ranges)
    placed = placed.join(counts.groupBy(*groups).agg(F.sum("n").alias("_all")), groups)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_before") <= place) & (place < F.col("_before") + F.col("n")), F.col(value)))

    def quartile(share: float) -> list[Column]:
        place = share * (F.col("_all") - 1)
        return [at(F.floor(place)).alias("a"), at(F.ceil(place)).alias("b"), F.max(place - F.floor(place)).alias("part")]

    found = placed.groupBy(*groups).agg(F.struct(*quartile(0.25)).alias("q1"), F.struct(*quartile(0.75)).alias("q3"))
    q1, q3 = (F.col(f"{q}.a") + (F.col(f"{q}.b") - F.col(f"{q}.a")) * F.col(f"{q}.part") for q in ("q1", "q3"))
    return found.select(*groups, (q1 - factor * (q3 - q1)).alias("low"), (q3 + factor * (q3 - q1)).alias("high"))
