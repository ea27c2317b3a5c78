"""Which customers will order in the coming month, learnt from what earlier months looked like at their start."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsense.session import work_path
from shopsense.sinks.tables import read_back, write_table

SPANS = (7, 30, 90)  # days before a month's start in which orders and actions are counted
ROWS_A_PARTITION = 50_000
SCORE_DIGITS = 6


def month_starts(cutoff: date, months: int) -> list[date]:
    """The starts of ``months`` months, the last of them at ``cutoff``."""
    if cutoff.day != 1:
        raise ValueError("the cutoff must be the first day of a month")
    first = cutoff.year * 12 + cutoff.month - months
    return [date((first + i) // 12, (first + i) % 12 + 1, 1) for i in range(months)]


def before_each(rows: DataFrame, time: str, starts: list[date]) -> DataFrame:
    """Each row once for every month start after it, with the days in between."""
    start = F.explode(F.filter(F.array(*map(F.lit, starts)), lambda s: F.col(time) < s.cast("timestamp")))
    return rows.withColumn("start", start).withColumn("ago", F.datediff("start", time))


def features_at(orders: DataFrame, actions: DataFrame, members: DataFrame, starts: list[date]) -> DataFrame:
    """One row per customer and month start after the first order, with what was known by then.

    Numbers are null-free: customers without actions or profile get zeros there. Every step sums up per
    customer before it shuffles, so one with very many orders is no burden.
    """
    log = lambda c: F.log1p(c.cast("double"))
    counts = lambda name: [log(F.count_if(F.col("ago") <= days)).alias(f"{name}_{days}") for days in SPANS]
    bought = before_each(orders, "o_date", starts).groupBy("user_id", "start").agg(
        *counts("orders"), log(F.count("*")).alias("orders"), log(F.min("ago")).alias("last_order"), log(F.max("ago")).alias("first_order"),
        log(F.sum("o_sku_num")).alias("units"))
    looked = before_each(actions, "a_date", starts).groupBy("user_id", "start").agg(*counts("actions"), log(F.count("*")).alias("actions"))
    age = F.regexp_extract(F.coalesce("age", F.lit("")), r"^(\d+)", 1).try_cast("double")
    known = members.groupBy("user_id").agg(F.max(age).alias("age"), F.max("user_lv_cd").cast("double").alias("grade"), F.max((F.col("sex") == 1).cast("double")).alias("sex"))
    return bought.join(looked, ["user_id", "start"], "left").join(known, "user_id", "left").fillna(0.0)


def score_buyers(order_log: DataFrame, user_actions: DataFrame, members: DataFrame, cutoff: date, months: int) -> DataFrame:
    """``(user_id, score)``: the chance of an order in the month from ``cutoff`` on, for everybody who ordered before.

    Rows from ``cutoff`` on are left out first. The model learns from each of the ``months`` - 1 months before:
    what was known at its start, and who ordered in it. With only buyers or only others to learn from, all scores
    are the share of buyers, or 0.5 without any example.
    """
    spark = order_log.sparkSession
    earlier: Column = F.lit(cutoff).cast("timestamp")
    orders = order_log.where(F.col("o_date") < earlier).distinct()
    starts = month_starts(cutoff, months)
    rows = features_at(orders, user_actions.where(F.col("a_date") < earlier), members, starts)
    came = orders.select("user_id", F.trunc("o_date", "month").alias("start"), F.lit(1.0).alias("label")).distinct()
    path = work_path(spark, "buyers")
    write_table(rows.join(came, ["user_id", "start"], "left").fillna(0.0, ["label"]), path)
    table = read_back(spark, path, [*rows.columns, "label"])
    past, now = table.where(F.col("start") < F.lit(cutoff)), table.where(F.col("start") == F.lit(cutoff))
    n, share = past.agg(F.count("*"), F.avg("label")).first()
    if not n or share in (0, 1):
        return now.select("user_id", F.lit(0.5 if share is None else share).cast("double").alias("score"))
    inputs = [c for c in rows.columns if c not in ("user_id", "start")]
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), LogisticRegression(regParam=0.001)])
    fitted = model.fit(past.orderBy("user_id", "start").coalesce(max(1, n // ROWS_A_PARTITION)))
    score = vector_to_array("probability")[1]
    return fitted.transform(now).select("user_id", F.round(score, SCORE_DIGITS).alias("score"))
