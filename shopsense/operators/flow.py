"""Footfall counts: devices heard and devices that came in, per probe and window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsense.functions.probe import window_start

FLOW_WINDOW_SECONDS = 3


def distinct_device_counts(kept: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Distinct devices and distinct devices inside the shop per group.

    Two aggregates instead of two COUNT(DISTINCT): first one row per group and
    device (map-side combined, so a device heard constantly costs one row per
    task), then a plain count. No Expand, no per-device state in one task.
    """
    per_device = (kept.groupBy(*keys, "mac")
                  .agg(F.max(F.col("in_shop").cast("int")).alias("inside")))
    group = [c for c in per_device.columns if c not in ("mac", "inside")]
    return (per_device.groupBy(*group)
            .agg(F.count("*").alias("total_flow"),
                 F.sum("inside").cast("long").alias("check_in_flow")))


def flow_counts(settled: DataFrame, seconds: int = FLOW_WINDOW_SECONDS) -> DataFrame:
    """Per shop, probe and tumbling window: total_flow, check_in_flow, check_in_rate.

    A window is short, so hardly any device is heard twice in it. Its sightings are brought together once and
    counted there, instead of being dealt out by device first.
    """
    kept = (settled.where("kept")
            .select("shop_id", "mmac", "mac", "in_shop", window_start(F.col("ts"), seconds).alias("time")))
    window = ["shop_id", "mmac", "time"]
    counts = distinct_device_counts(kept.repartition(*window), window)
    return counts.withColumn("check_in_rate", F.try_divide("check_in_flow", "total_flow").cast("double"))


def visit_depth_rates(visits: DataFrame, seconds: int = FLOW_WINDOW_SECONDS) -> DataFrame:
    """Deep and shallow (bounce) shares of the visits starting in each window.

    A visit counts at its shop, its entry probe and the window of its start;
    it is deep when its stay exceeds the entry probe's ``visit_time_split``
    minutes. The two shares add up to 1.
    """
    deep = F.col("stay_ms") > F.col("entry_time_split").cast("long") * 60_000
    rates = (visits.select("shop_id", F.col("entry_mmac").alias("mmac"),
                           window_start(F.col("visit_start"), seconds).alias("time"),
                           deep.cast("int").alias("deep"))
             .groupBy("shop_id", "mmac", "time")
             .agg(F.avg("deep").alias("deep_visit_rate")))
    return rates.withColumn("shallow_visit_rate", 1.0 - F.col("deep_visit_rate"))


FLOW_COLUMNS = ["shop_id", "mmac", "time", "total_flow", "check_in_flow", "check_in_rate",
                "deep_visit_rate", "shallow_visit_rate"]


def user_visit_facts(settled: DataFrame, visits: DataFrame, seconds: int = FLOW_WINDOW_SECONDS) -> DataFrame:
    """The flow fact row: counts of the window, completed by the visit shares (null without visits)."""
    counts = flow_counts(settled, seconds)
    rates = visit_depth_rates(visits, seconds)
    return counts.join(rates, ["shop_id", "mmac", "time"], "left").select(*FLOW_COLUMNS)
