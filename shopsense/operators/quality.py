"""Report quality: repeated deliveries, defects per probe and day, the probe listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsense.functions.probe import normalize_probe
from shopsense.operators.ingest import delivery_groups, report_time, split_by_repeats
from shopsense.operators.joins import broadcast_if_small
from shopsense.sources.probe_reports import REPORT_COLUMNS


def repeated_deliveries(reports: DataFrame) -> DataFrame:
    """Groups of reports identical apart from arrival number and time, with more than one copy."""
    return (delivery_groups(reports).where(F.col("copies") > 1)
            .select("first_seq", "copies", "first_ingest", "last_ingest"))


def quality_profile(reports: DataFrame, elements: DataFrame, sites: DataFrame) -> DataFrame:
    """Per probe (trimmed, lower case) and arrival date: reports and counts of each defect.

    ``elements`` are the typed elements of all reports (repeats included), as
    ``report_elements`` gives them; a repeat is any report that is not the
    first delivery of its group.
    """
    single, repeated = split_by_repeats(reports)
    firsts = repeated.groupBy(*REPORT_COLUMNS).agg(F.min("ingest_seq").alias("ingest_seq")).select("ingest_seq")
    flagged = (repeated.join(firsts.withColumn("is_first", F.lit(True)), "ingest_seq", "left")
               .unionByName(single.withColumn("is_first", F.lit(True)))
               .select("ingest_seq", normalize_probe("mmac").alias("mmac"),
                       F.to_date("ingest_ts").alias("date"),
                       F.coalesce("is_first", F.lit(False)).alias("is_first"),
                       (F.col("data").isNull() | (F.size("data") == 0)).alias("no_data"),
                       report_time(F.col("time"), F.col("ingest_ts")).isNull().alias("bad_time")))
    per_report = flagged.groupBy("mmac", "date").agg(
        F.count("*").alias("reports"), F.count_if(~F.col("is_first")).alias("repeats"),
        F.count_if("no_data").alias("no_data"), F.count_if("bad_time").alias("bad_time"))
    per_element = (elements.select(F.to_date("ingest_ts").alias("date"), "mmac",
                                   F.col("mac").isNull().alias("bad_mac"),
                                   F.col("rssi").isNull().alias("bad_rssi"),
                                   F.col("range_m").isNull().alias("null_range"))
                   .groupBy("mmac", "date").agg(F.count_if("bad_mac").alias("bad_mac"),
                                                F.count_if("bad_rssi").alias("bad_rssi"),
                                                F.count_if("null_range").alias("null_range")))
    known = broadcast_if_small(sites.select(normalize_probe("mmac").alias("mmac")).distinct()
                               .withColumn("registered", F.lit(True)))
    # Reports without a probe address form a group of their own, so addresses match null-safe.
    found = per_element.withColumnsRenamed({"mmac": "_mmac", "date": "_date"})
    same = F.col("mmac").eqNullSafe(F.col("_mmac")) & (F.col("date") == F.col("_date"))
    out = per_report.join(found, same, "left").join(known, "mmac", "left")
    return out.select("mmac", "date", "reports", "repeats", "no_data", "bad_time",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bad_mac", "bad_rssi", "null_range")],
                      F.coalesce("registered", F.lit(False)).alias("registered"))


def probe_listing(sites: DataFrame, shops: DataFrame, settings: DataFrame, deliveries: DataFrame,
                  sightings: DataFrame) -> DataFrame:
    """Every registered probe with shop name, owner, settings state and what it reported.

    ``deliveries`` are the first deliveries of reports; ``sightings`` their
    valid sightings. A probe address matches ignoring case.
    """
    reports = (deliveries.select(normalize_probe("mmac").alias("mmac"))
               .groupBy("mmac").agg(F.count("*").alias("reports")))
    seen = sightings.groupBy("mmac").agg(F.count("*").alias("total_data"), F.max("ts").alias("last_time"))
    has = (settings.select("shop_id", normalize_probe("mmac").alias("mmac")).distinct()
           .withColumn("has_settings", F.lit(True)))
    s = sites.withColumn("key", normalize_probe("mmac"))
    out = (s.join(shops.select("shop_id", "shop_name", F.col("shop_owner").alias("user_name")), "shop_id", "left")
           .join(reports.withColumnRenamed("mmac", "key"), "key", "left")
           .join(seen.withColumnRenamed("mmac", "key"), "key", "left")
           .join(has.withColumnRenamed("mmac", "key"), ["shop_id", "key"], "left"))
    return out.select("site_id", "shop_id", "mmac", "shop_name", "user_name", "state", "rate",
                      F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
                      F.coalesce("total_data", F.lit(0)).cast("long").alias("total_data"),
                      "last_time", F.coalesce("has_settings", F.lit(False)).alias("has_settings"))


def probe_outages(sites: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Spans of more than 24 hours in which a registered probe sent nothing.

    The last span is open if the probe is silent at the time of the latest report of all. A probe never heard
    has one row without times. No such span lies within one UTC day, so only the ends of each day are
    compared, however much a probe reports.
    """
    probes = sites.groupBy(normalize_probe("mmac").alias("mmac")).agg(F.max_by("shop_id", "site_id").alias("shop_id")).where("mmac is not null")
    times = deliveries.select(normalize_probe("mmac").alias("mmac"), report_time(F.col("time"), F.col("ingest_ts")).alias("ts")).where("ts is not null")
    days = (times.groupBy("mmac", F.to_date("ts").alias("date")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
            .join(broadcast_if_small(probes.select("mmac")), "mmac", "left_semi"))
    now = days.select(F.max("last")).scalar()
    spans = days.select("mmac", F.col("last").alias("silent_from"), F.lead("first").over(Window.partitionBy("mmac").orderBy("date")).alias("silent_until"))
    hours = (F.unix_micros(F.coalesce("silent_until", now)) - F.unix_micros("silent_from")) / 3.6e9
    silent = spans.withColumn("hours", hours).where("hours > 24")  # one row
    heard = days.select("mmac").distinct()
    never = probes.join(heard, "mmac", "left_anti")
    return (probes.join(silent, "mmac").select("mmac", "shop_id", "silent_from", "silent_until", "hours")
            .unionByName(never, allowMissingColumns=True))
