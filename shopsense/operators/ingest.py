"""From raw probe reports to typed sightings.

A report may be delivered more than once; copies are equal in every column
but the collector's arrival number and time, and only the first delivery
counts. Each element of a report's ``data`` array is one sighting. Elements
whose time, device address or signal cannot be read are set aside with a
reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsense.functions.probe import (double_text, int_text, normalize_mac,
                                       normalize_probe, parse_probe_time)
from shopsense.operators.joins import broadcast_if_small
from shopsense.sources.probe_reports import REPORT_COLUMNS

# A report time is trusted from this long before its arrival ...
MAX_DELAY = "INTERVAL 7 DAYS"
# ... to this long after it (probe clocks run a little fast).
MAX_LEAD = "INTERVAL 1 HOUR"
# Most hashes of repeated reports that are copied to every executor, at 8 bytes each.
REPEATS_LIMIT = 5_000_000

SIGHTING_COLUMNS = ["ingest_seq", "mmac", "mac", "ts", "rssi", "range_m"]


def split_by_repeats(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(single, repeated)``: reports that are surely alone, and those that may have copies.

    Copies have equal hashes, so a report whose hash occurs once has none. Only hashes are shuffled to
    find that out; whole reports, with all that they heard, stay where they are read.
    """
    content = F.xxhash64(*REPORT_COLUMNS)
    repeated = (reports.groupBy(content.alias("_content")).agg(F.count("*").alias("n"))
                .where("n > 1").select("_content"))
    lookup = broadcast_if_small(repeated, REPEATS_LIMIT)
    keyed = reports.withColumn("_content", content)
    return (keyed.join(lookup, "_content", "left_anti").select(*reports.columns),
            keyed.join(lookup, "_content", "left_semi").select(*reports.columns))


def first_deliveries(reports: DataFrame) -> DataFrame:
    """One row per delivery: the copy with the lowest ``ingest_seq``.

    Reports that may have copies are grouped on every report column (nested data compared element by
    element, nulls equal); all others pass as they are.
    """
    single, repeated = split_by_repeats(reports)
    firsts = (repeated.groupBy(*REPORT_COLUMNS)
              .agg(F.min("ingest_seq").alias("ingest_seq"),
                   F.min_by("ingest_ts", "ingest_seq").alias("ingest_ts")))
    return firsts.unionByName(single.select(*firsts.columns))


def delivery_groups(reports: DataFrame) -> DataFrame:
    """Groups of reports that are the same delivery, with their size and span."""
    return (reports.groupBy(*REPORT_COLUMNS)
            .agg(F.min("ingest_seq").alias("first_seq"),
                 F.count("*").alias("copies"),
                 F.min("ingest_ts").alias("first_ingest"),
                 F.max("ingest_ts").alias("last_ingest")))


def report_time(time_text: Column, ingest_ts: Column) -> Column:
    """The report's clock time, null when unreadable or implausible for its arrival."""
    t = parse_probe_time(time_text)
    plausible = (t >= ingest_ts - F.expr(MAX_DELAY)) & (t <= ingest_ts + F.expr(MAX_LEAD))
    return F.when(plausible, t)


def report_elements(reports: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every element of every report, typed, with its defects spelled out.

    Null or empty ``data`` gives no row. ``reason`` is null for a valid
    sighting, else a comma list of ``bad_time``, ``bad_mac``, ``bad_rssi``.
    ``carry`` names extra report columns to keep on each element.
    """
    # Time and address belong to the report: read them once, before its elements are taken apart.
    timed = reports.select(
        "ingest_seq", "ingest_ts", *carry, "data",
        normalize_probe("mmac").alias("mmac"),
        report_time(F.col("time"), F.col("ingest_ts")).alias("ts"))
    base = timed.select("ingest_seq", "ingest_ts", *carry, "mmac", "ts", F.posexplode("data").alias("pos", "el"))
    typed = base.select(
        "ingest_seq", "ingest_ts", *carry, "mmac", "ts", "pos", "el",
        normalize_mac(F.col("el.mac")).alias("mac"),
        int_text(F.col("el.rssi")).alias("rssi"),
        double_text(F.col("el.range")).alias("range_m"))
    reason = F.concat_ws(",",
                         F.when(F.col("ts").isNull(), F.lit("bad_time")),
                         F.when(F.col("mac").isNull(), F.lit("bad_mac")),
                         F.when(F.col("rssi").isNull(), F.lit("bad_rssi")))
    return typed.withColumn("reason", F.when(reason != "", reason))


def sightings_from_elements(elements: DataFrame) -> DataFrame:
    """Valid elements as sightings."""
    return elements.where(F.col("reason").isNull()).select(*SIGHTING_COLUMNS)


def quarantine_from_elements(elements: DataFrame) -> DataFrame:
    """Invalid elements, kept whole with the report's ``ingest_seq`` and the reason."""
    return elements.where(F.col("reason").isNotNull()).select(
        "ingest_seq", "pos", F.col("el").alias("element"), "reason")


def sightings(reports: DataFrame) -> DataFrame:
    """Typed sightings of the first deliveries of ``reports``."""
    return sightings_from_elements(report_elements(first_deliveries(reports)))
