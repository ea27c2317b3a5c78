"""Visitor profiles, device makers and per-probe device summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.functions.probe import normalize_prefix
from shopsense.operators.joins import broadcast_if_small

UNKNOWN_BRAND = "Unknown"

PROFILE_COLUMNS = ["shop_id", "mac", "brand", "first_time", "recent_time", "stay_ms", "visits",
                   "visit_cycle_ms", "is_returning", "is_active"]


def vendor_lookup(vendors: DataFrame) -> DataFrame:
    """Prefix (lower case, colons) to maker name; the smallest trimmed name wins a shared prefix."""
    return (vendors.select(normalize_prefix(F.col("mac_prefix")).alias("prefix"),
                           F.trim("vendor_name").alias("name"))
            .groupBy("prefix").agg(F.min("name").alias("name")))


def with_brand(df: DataFrame, vendors: DataFrame, mac_col: str = "mac") -> DataFrame:
    """Add ``brand``: the maker of the address's first three octets, else 'Unknown'."""
    lookup = broadcast_if_small(vendor_lookup(vendors))
    joined = df.join(lookup, F.substring(F.col(mac_col), 1, 8) == lookup["prefix"], "left")
    brand = F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit(UNKNOWN_BRAND)).otherwise(F.col("name"))
    return joined.withColumn("brand", brand).drop("prefix", "name")


def device_brands(sightings: DataFrame, vendors: DataFrame) -> DataFrame:
    """One row per distinct device address heard, with its maker."""
    return with_brand(sightings.select("mac").distinct(), vendors).select("mac", "brand")


def visitor_profiles(numbered_visits: DataFrame, vendors: DataFrame) -> DataFrame:
    """One profile per shop and device that visited.

    The latest visit's entry probe supplies the rules: returning when some
    start-to-start gap exceeds ``visit_cycle`` days, active when visits exceed
    ``activity_degree``. ``numbered_visits`` carries ``since_prev_ms``.
    """
    latest = F.struct("since_prev_ms", "entry_cycle", "entry_activity")
    prof = (numbered_visits.groupBy("shop_id", "mac")
            .agg(F.min("visit_start").alias("first_time"),
                 F.max("visit_start").alias("recent_time"),
                 F.sum("stay_ms").alias("stay_ms"),
                 F.count("*").alias("visits"),
                 F.max("since_prev_ms").alias("longest_gap_ms"),
                 F.max_by(latest, F.col("visit_start")).alias("latest")))
    prof = prof.select(
        "shop_id", "mac", "first_time", "recent_time", "stay_ms", "visits",
        F.col("latest.since_prev_ms").alias("visit_cycle_ms"),
        F.coalesce(F.col("longest_gap_ms") > F.col("latest.entry_cycle").cast("long") * 86_400_000,
                   F.lit(False)).alias("is_returning"),
        (F.col("visits") > F.col("latest.entry_activity")).alias("is_active"))
    return with_brand(prof, vendors).select(*PROFILE_COLUMNS)


def probe_device_summary(settled: DataFrame, rules: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per probe and device heard (passers-by included): first and last time, count, flag.

    Active when the kept sightings exceed the probe's ``activity_degree``.
    """
    per = (settled.where("kept").groupBy("mmac", "mac")
           .agg(F.min("ts").alias("first_time"), F.max("ts").alias("last_time"),
                F.count("*").alias("arise_times")))
    probes = broadcast_if_small(rules.select("mmac", "shop_id", "addr", "lat", "lon", "activity_degree"))
    out = per.join(probes, "mmac", "inner")
    out = out.withColumn("is_active", F.col("arise_times") > F.col("activity_degree"))
    return with_brand(out, vendors).select(
        "mmac", "mac", "shop_id", "addr", "lat", "lon", "brand", "first_time", "last_time",
        "arise_times", "is_active")
