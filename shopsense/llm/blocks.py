"""Groups of any size compared pair by pair, in blocks that each fit a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1000  # rows on each side of a block
SPREAD = 256  # parts that the rows of one key are dealt over


def with_total(rows: DataFrame, key: str, node: str, name: str, part: Column, total: Callable[[str], Column]) -> DataFrame:
    """Add to each row an aggregate over all rows of its key, as column ``name``.

    ``part`` aggregates rows and ``total`` its results. A key's rows are dealt over up to SPREAD parts
    by a hash of ``node`` and stay apart, so that a key with a large share of all rows fills no task.
    """
    dealt = rows.withColumn("_deal", F.pmod(F.xxhash64(node, F.lit(5)), F.lit(SPREAD)))
    parts = dealt.groupBy(key, "_deal").agg(part.alias(name))
    totals = parts.groupBy(key).agg(total(name).alias(name), F.collect_list("_deal").alias("_deal"))
    return dealt.join(totals.withColumn("_deal", F.explode("_deal")), [key, "_deal"]).drop("_deal")


def in_blocks(members: DataFrame, group: str, node: str, rows_a_task: int = 2000) -> DataFrame:
    """Rows of each group dealt so that every pair of them meets in exactly one block.

    A group is cut into parts of about BLOCK rows, and each part meets each. ``side`` says which of
    the two parts of its block a row belongs to: 0, 1, or 2 if the part meets itself. ``task`` says what
    to compare together: one block of a group that was cut, or several groups that were not.
    """
    parts = with_total(members, group, node, "parts", F.count("*"), lambda n: F.ceil(F.sum(n) / BLOCK).cast("int"))
    tasks = max(8, members.count() // rows_a_task)
    return (parts.withColumn("part", F.pmod(F.xxhash64(node, F.lit(3)), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("side", F.when(F.col("part") == F.col("other"), 2).otherwise((F.col("part") > F.col("other")).cast("int")))
            .withColumn("block", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")))
            .withColumn("task", F.when(F.col("parts") > 1, F.col("block")).otherwise(F.pmod("block", F.lit(tasks))))
            .drop("parts", "part", "other"))


def blocks_of(table: pa.Table):
    """The two sides of each block of a task, as row numbers; equal if the part meets itself."""
    block, side = table["block"].to_numpy(), table["side"].to_numpy()
    order = np.argsort(block, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        own = rows[side[rows] == 2]
        if len(own):
            yield own, own
        else:
            yield rows[side[rows] == 0], rows[side[rows] == 1]
