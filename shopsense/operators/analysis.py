"""Questions a shop owner asks of the footfall tables: who comes back, which entry distance fits, how shops compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsense.operators.reports import normalize_owner

# Entry distances in metres that the settings allow.
ENTRY_RANGES = range(1, 21)

# Position column and the value it ranks by.
RANKED_BY = {"by_entry_rate": "entry_rate", "by_stay": "mean_stay_ms", "by_visits": "visits"}


def visitor_retention(visits: DataFrame) -> DataFrame:
    """Per shop and month of first visit, how many of those visitors came in each month since.

    A visitor is a device at one shop. Months run to the latest one in ``visits``; those without any
    of the visitors have 0. A device's set of months is as short as the calendar.
    """
    month = F.trunc("visit_start", "month")
    seen = visits.groupBy("shop_id", "mac").agg(F.collect_set(month).alias("months"))
    counts = (seen.select("shop_id", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("shop_id", "cohort_month", "month").agg(F.count("*").alias("visitors")))
    last = counts.select(F.max("month")).scalar()
    cohorts = counts.where("month = cohort_month").select(
        "shop_id", "cohort_month", F.col("visitors").alias("cohort"),
        F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    joined = cohorts.join(counts, ["shop_id", "cohort_month", "month"], "left").fillna(0, ["visitors"])
    return joined.select("shop_id", "cohort_month", "month", "cohort", "visitors",
                         (F.col("visitors") / F.col("cohort")).alias("share"))


def entries_by_range(settled: DataFrame, ranges: range = ENTRY_RANGES) -> DataFrame:
    """Per probe and entry distance, how many of the devices heard would count as having entered.

    Only a device's nearest sighting matters, so the sightings are read once for all distances.
    """
    nearest = (settled.where("kept").groupBy("shop_id", "mmac", "mac")
               .agg(F.min("range_m").alias("nearest")))
    entered = [F.struct(F.lit(r).alias("visit_range"), F.count_if(F.col("nearest") < r).alias("entered")) for r in ranges]
    per_probe = nearest.groupBy("shop_id", "mmac").agg(F.count("*").alias("devices"), F.array(*entered).alias("ranges"))
    return (per_probe.select("shop_id", "mmac", "devices", F.inline("ranges"))
            .select("shop_id", "mmac", "visit_range", "entered", (F.col("entered") / F.col("devices")).alias("entry_rate")))


def shop_ranking(scorecard: DataFrame, shops: DataFrame) -> DataFrame:
    """Each owner's shops with their places by entry rate, mean stay and visits, highest first, nulls last."""
    owned = shops.where("shop_owner is not null").select("shop_id", normalize_owner(F.col("shop_owner")).alias("owner"))
    places = {name: F.row_number().over(Window.partitionBy("owner").orderBy(F.desc_nulls_last(value), "shop_id"))
              for name, value in RANKED_BY.items()}
    return owned.join(scorecard, "shop_id").select("owner", "shop_id", *RANKED_BY.values()).withColumns(places)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Quarantined elements per probe, day of arrival and first reason."""
    return (quarantine.groupBy("mmac", F.to_date("ingest_ts").alias("date"),
                               F.substring_index("reason", ",", 1).alias("reason"))
            .agg(F.count("*").alias("elements")))
