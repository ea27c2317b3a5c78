"""Visitor profiles in one stored table that each month's visits bring up to date, with every month's state readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsense.plans.footfall import Footfall
from shopsense.session import work_path
from shopsense.sinks.runs import RunTable, bucket_of
from shopsense.sinks.tables import read_back, write_partitioned

DEVICE = ["shop_id", "mac"]
STATE = ("shop_id long, mac string, first_time timestamp, recent_time timestamp, stay_ms long, visits long, visit_cycle_ms long, "
         "longest_gap_ms long, entry_cycle int, entry_activity int")
COLUMNS = ["shop_id", "mac", "first_time", "recent_time", "stay_ms", "visits", "visit_cycle_ms", "is_returning", "is_active"]


def updated_profiles(before: DataFrame, new_visits: DataFrame) -> DataFrame:
    """Profiles after visits that all start later than those that ``before`` sums up."""
    by_start = Window.partitionBy(*DEVICE).orderBy("visit_start")
    gap = F.unix_millis("visit_start") - F.unix_millis(F.lag("visit_start").over(by_start))
    new = new_visits.withColumn("gap", gap).groupBy(*DEVICE).agg(
        F.min("visit_start").alias("first"), F.max("visit_start").alias("last"), F.sum("stay_ms").alias("stay"), F.count("*").alias("n"), F.max("gap").alias("longest"),
        F.max_by(F.struct("gap", "entry_cycle", "entry_activity"), "visit_start").alias("latest"))
    pause = F.unix_millis("first") - F.unix_millis("recent_time")  # null for new visitors
    return new.join(before, DEVICE, "left").select(
        *DEVICE, F.coalesce("first_time", "first").alias("first_time"), F.col("last").alias("recent_time"),
        (F.col("stay") + F.coalesce("stay_ms", F.lit(0))).alias("stay_ms"), (F.col("n") + F.coalesce("visits", F.lit(0))).alias("visits"),
        F.coalesce("latest.gap", pause).alias("visit_cycle_ms"), F.greatest("longest_gap_ms", "longest", pause).alias("longest_gap_ms"),
        "latest.entry_cycle", "latest.entry_activity")


def with_flags(profiles: DataFrame) -> DataFrame:
    """Returning and active by the rules of the latest visit's probe."""
    returning = F.coalesce(F.col("longest_gap_ms") > F.col("entry_cycle").cast("long") * 86_400_000, F.lit(False))
    return profiles.withColumns({"is_returning": returning, "is_active": F.col("visits") > F.col("entry_activity")}).select(*COLUMNS)


class ProfileStore:
    """The stored table. A month's run reads and writes only the buckets that hold the month's visitors."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        self.table = RunTable(spark, path, STATE, "bucket")
        self.buckets = buckets

    def add_month(self, visits: DataFrame, month: int) -> None:
        """Bring the table up to date with all visits that start in a month (as 202601)."""
        bucket = bucket_of(DEVICE, self.buckets)
        parts = [r[0] for r in visits.select(bucket).distinct().collect()]
        before = self.table.latest_keys(DEVICE, month - 1, parts).drop("bucket")
        self.table.replace_keys(updated_profiles(before, visits).withColumn("bucket", bucket), DEVICE, month, parts)

    def profiles(self, month: int | None = None) -> DataFrame:
        """One row per shop and visitor, as of now or as of the end of a month."""
        return with_flags(self.table.latest_keys(DEVICE, month))


def visitor_profile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's visitors with their profiles as of that month's end."""
    path = work_path(spark, "monthly-visits")
    visits = Footfall(spark, folder).visits.withColumn("month", F.date_format("visit_start", "yyyyMM").cast("int"))
    write_partitioned(visits, path, ["month"], cluster_by=DEVICE)
    visits = read_back(spark, path, visits.columns, visits.schema)
    store = ProfileStore(spark, work_path(spark, "monthly-profiles"))
    months = [r.month for r in visits.select("month").distinct().orderBy("month").collect()]
    for month in months:
        store.add_month(visits.where(F.col("month") == month), month)
    month_of = lambda rows, first: rows.select(first.cast("date").alias("month"), *COLUMNS)
    result = month_of(store.profiles(0), F.lit(None))
    for month in months:
        first = F.to_date(F.lit(f"{month}01"), "yyyyMMdd")
        result = result.unionByName(month_of(store.profiles(month).where(F.trunc("recent_time", "month") == first), first))
    return result
