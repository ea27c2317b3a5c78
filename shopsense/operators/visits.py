"""Visits: runs of in-shop sightings of one device at one shop.

A new visit starts at a device's first in-shop sighting and at every
sighting more than ``gap`` after the previous one. Stay is last minus first
sighting, so a lone sighting stays 0 ms. The entry probe is the probe of the
first sighting (lowest address on a tie), and its rules judge the visit.

A device can be heard constantly (a shop's own terminal), so its sightings are not put in order one by
one. Two sightings in the same stretch of time that is no longer than the gap always belong together. They
are summed up by stretch and probe, mostly where they are read, and only these sums are shuffled, put in
order per device and merged by the gap rule. Both steps are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIT_GAP_MINUTES = 30
CHUNK_SECONDS = 3600

VISIT_COLUMNS = ["shop_id", "mac", "visit_start", "visit_end", "stay_ms", "entry_mmac", "sightings"]


def _new_run(prev_end, start, gap_micros: int):
    return F.when(prev_end.isNull() | ((F.unix_micros(start) - F.unix_micros(prev_end)) > gap_micros), 1).otherwise(0)


def visit_runs(settled: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """In-shop sightings summed up by device, probe and stretch of time: ``(shop_id, mac, start, end, n, entry)``.

    A stretch lasts ``chunk_seconds``, but never longer than the gap. Runs of several probes may overlap.
    """
    stretch = max(min(gap_minutes * 60, chunk_seconds) * 1_000_000, 1)
    probe = ["mmac", "visit_time_split", "visit_cycle", "activity_degree"]
    return (settled.where("in_shop")
            .groupBy("shop_id", "mac", *probe, F.floor(F.unix_micros("ts") / stretch).alias("stretch"))
            .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count("*").alias("n"))
            .select("shop_id", "mac", "start", "end", "n", F.struct(F.col("start").alias("ts"), *probe).alias("entry")))


def runs_of_visits(visits: DataFrame) -> DataFrame:
    """Visits as runs again, so that new sightings can be merged into them."""
    entry = F.struct(F.col("visit_start").alias("ts"), F.col("entry_mmac").alias("mmac"), F.col("entry_time_split").alias("visit_time_split"),
                     F.col("entry_cycle").alias("visit_cycle"), F.col("entry_activity").alias("activity_degree"))
    return visits.select("shop_id", "mac", F.col("visit_start").alias("start"), F.col("visit_end").alias("end"), F.col("sightings").alias("n"), entry.alias("entry"))


def merge_runs(runs: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits from runs: those at most ``gap`` apart belong together. Runs may overlap.

    Inside a run no sighting is further than the gap from the next, so its ends are all that counts.
    """
    by_device = Window.partitionBy("shop_id", "mac").orderBy("start", "end")
    earlier = F.max("end").over(by_device.rowsBetween(Window.unboundedPreceding, -1))
    merged = (runs.withColumn("new", _new_run(earlier, F.col("start"), gap_minutes * 60 * 1_000_000))
              .withColumn("visit", F.sum("new").over(by_device.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    visits = (merged.groupBy("shop_id", "mac", "visit")
              .agg(F.min("start").alias("visit_start"), F.max("end").alias("visit_end"),
                   F.sum("n").alias("sightings"), F.min("entry").alias("entry")))
    return visits.select(
        "shop_id", "mac", "visit_start", "visit_end",
        (F.unix_millis("visit_end") - F.unix_millis("visit_start")).alias("stay_ms"),
        F.col("entry.mmac").alias("entry_mmac"), "sightings",
        F.col("entry.visit_time_split").alias("entry_time_split"),
        F.col("entry.visit_cycle").alias("entry_cycle"),
        F.col("entry.activity_degree").alias("entry_activity"))


def visits_with_entry(settled: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES,
                      chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Visits with the rules of the entry sighting's probe."""
    return merge_runs(visit_runs(settled, gap_minutes, chunk_seconds), gap_minutes)


def number_visits(visits: DataFrame) -> DataFrame:
    """Add ``visit_no`` (rank by start per shop and device, from 1) and ``since_prev_ms``."""
    w = Window.partitionBy("shop_id", "mac").orderBy("visit_start")
    prev = F.lag("visit_start").over(w)
    return (visits.withColumn("visit_no", F.row_number().over(w))
            .withColumn("since_prev_ms", F.unix_millis("visit_start") - F.unix_millis(prev)))


def visit_log(visits: DataFrame) -> DataFrame:
    """The stored visit log columns."""
    return number_visits(visits).select(*VISIT_COLUMNS, "visit_no")
