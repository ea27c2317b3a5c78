"""Order sequences: repurchase intervals and crediting browsing actions to orders.

Both need, per user and product, a neighbour in time order (the previous
order, or the next order after an action). One window over a whole
(user, product) group would put a heavy buyer's history into one task, so
the neighbour is found in two exact steps: within day-sized chunks of the
group, then, for rows at a chunk's edge, from the nearest non-empty chunk
(a table of one row per group and chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsense.functions.probe import window_start

CHUNK_SECONDS = 86_400

INTERVAL_COLUMNS = ["o_id", "user_id", "sku_id", "o_date", "prev_date", "interval_days"]
ORDER_ITEM = ["o_id", "o_date", "o_area", "o_sku_num", "prev_date"]
ATTRIBUTION_COLUMNS = ["o_id", "user_id", "sku_id", "o_date", "a_date", "a_type", "a_num", "days_before"]


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders with whole-row repeats removed."""
    return orders.dropDuplicates()


def previous_order(orders: DataFrame, keys: list[str] = ("user_id", "sku_id"),
                   chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Add ``prev_date``: the ``o_date`` of the order before, by (o_date, o_id), per ``keys``."""
    keys = list(keys)
    chunked = orders.withColumn("_chunk", window_start(F.col("o_date"), chunk_seconds))
    w = Window.partitionBy(*keys, "_chunk").orderBy("o_date", "o_id")
    within = chunked.withColumn("_prev", F.lag("o_date").over(w))
    last = chunked.groupBy(*keys, "_chunk").agg(F.max("o_date").alias("_last"))
    w2 = Window.partitionBy(*keys).orderBy("_chunk")
    edge = last.withColumn("_edge", F.lag("_last").over(w2)).drop("_last")
    out = within.join(edge, [*keys, "_chunk"], "left")
    return out.withColumn("prev_date", F.coalesce("_prev", "_edge")).drop("_chunk", "_prev", "_edge")


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """One row per distinct order with the previous order time and the gap in UTC days."""
    prev = previous_order(distinct_orders(orders))
    return prev.withColumn("interval_days", F.datediff(F.to_date("o_date"), F.to_date("prev_date")))


def repurchase_lists(intervals: DataFrame) -> DataFrame:
    """Each user and product's orders as one list sorted by (o_date, o_id)."""
    item = F.struct("o_date", "o_id", *[c for c in ORDER_ITEM if c not in ("o_date", "o_id")])
    ordered = F.sort_array(F.collect_list(item))
    return (intervals.groupBy("user_id", "sku_id")
            .agg(F.transform(ordered, lambda o: F.struct(*[o[c].alias(c) for c in ORDER_ITEM])).alias("orders")))


def action_lists(actions: DataFrame) -> DataFrame:
    """Each user and product's actions as one list sorted by (a_date, a_type, a_num)."""
    item = F.struct("a_date", "a_type", "a_num")
    return actions.groupBy("user_id", "sku_id").agg(F.sort_array(F.collect_list(item)).alias("actions"))


def attribute_actions(intervals: DataFrame, actions: DataFrame,
                      chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Credit each action to the order it preceded: ``prev_date < a_date <= o_date``.

    That order is the first one, by (o_date, o_id), at or after the action.
    Orders and actions are merged into one time line per user and product;
    at equal times actions sort first. Each action takes the next order in its
    chunk, or else the first order of the next non-empty chunk. Orders that
    credit nothing stay with null action columns.
    """
    keys = ["user_id", "sku_id"]
    order_rows = intervals.select(
        *keys, F.col("o_date").alias("t"), F.lit(1).alias("kind"),
        F.struct("o_date", "o_id").alias("order"),
        F.lit(None).cast("timestamp").alias("a_date"), F.lit(None).cast("int").alias("a_type"),
        F.lit(None).cast("int").alias("a_num"))
    action_rows = actions.select(
        *keys, F.col("a_date").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("struct<o_date:timestamp,o_id:bigint>").alias("order"),
        "a_date", "a_type", "a_num")
    line = order_rows.unionByName(action_rows).withColumn("_chunk", window_start(F.col("t"), chunk_seconds))

    # Running minimum over the reversed time line: O(n) per chunk, unlike an
    # unbounded-following frame, which is recomputed for every row.
    ahead = (Window.partitionBy(*keys, "_chunk")
             .orderBy(F.desc("t"), F.desc("kind"), F.desc("order"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    line = line.withColumn("_next", F.min("order").over(ahead))
    firsts = line.groupBy(*keys, "_chunk").agg(F.min("order").alias("_first"))
    later = (Window.partitionBy(*keys).orderBy(F.desc("_chunk"))
             .rowsBetween(Window.unboundedPreceding, -1))
    edge = firsts.withColumn("_edge", F.min("_first").over(later)).drop("_first")

    acts = line.where("kind = 0").join(edge, [*keys, "_chunk"], "left")
    credited = (acts.withColumn("_o", F.coalesce("_next", "_edge")).where(F.col("_o").isNotNull())
                .select(F.col("_o.o_id").alias("o_id"), *keys, F.col("_o.o_date").alias("o_date"),
                        "a_date", "a_type", "a_num"))
    credited = credited.withColumn("days_before", F.datediff(F.to_date("o_date"), F.to_date("a_date")))
    bare = (intervals.join(credited.select("o_id"), "o_id", "left_anti")
            .select("o_id", *keys, "o_date",
                    F.lit(None).cast("timestamp").alias("a_date"), F.lit(None).cast("int").alias("a_type"),
                    F.lit(None).cast("int").alias("a_num"), F.lit(None).cast("int").alias("days_before")))
    return credited.select(*ATTRIBUTION_COLUMNS).unionByName(bare.select(*ATTRIBUTION_COLUMNS))


def repurchase_cycle_by_sku(intervals: DataFrame) -> DataFrame:
    """Per product: orders, buyers, buyers with two or more orders, mean interval in days."""
    per_user = intervals.groupBy("sku_id", "user_id").agg(
        F.count("*").alias("n"), F.sum("interval_days").alias("s"), F.count("interval_days").alias("c"))
    out = per_user.groupBy("sku_id").agg(
        F.sum("n").alias("orders"), F.count("*").alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
        F.try_divide(F.sum("s"), F.sum("c")).cast("double").alias("mean_interval_days"))
    return out.select("sku_id", F.col("orders").cast("long"), "buyers", "repeat_buyers", "mean_interval_days")
