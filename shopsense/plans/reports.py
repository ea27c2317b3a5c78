"""Footfall history and report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsense.operators import analysis, reports, traffic
from shopsense.operators.flow import FLOW_COLUMNS
from shopsense.operators.history import decode_daily_store
from shopsense.operators.ranks import with_places
from shopsense.plans.footfall import Footfall
from shopsense.session import checkpoint_root, work_path
from shopsense.sinks.reports import export_report
from shopsense.sinks.tables import read_back, write_table

REPORT_OWNER = "owner_000"
SCOPE_OWNERS = ["owner_000", "owner_001", "owner_007"]
BRAND_PREFIXES = ["Ko", "Lan", "Unknown"]
PAGE_OFFSET = 100
PAGE_SIZE = 50


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.hourly_traffic(Footfall(spark, folder).settled)


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and entries per shop for all 24 hours of every day, empty hours 0."""
    return _hourly(spark, folder)


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and entries per shop and date, as sums of the hours."""
    return traffic.daily_traffic(_hourly(spark, folder))


def period_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly, yearly, per-shop and grand totals rolled up from days."""
    return traffic.period_traffic(traffic.daily_traffic(_hourly(spark, folder)))


def traffic_profile_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean traffic and entries per shop by hour of day."""
    return traffic.hour_of_day_profile(_hourly(spark, folder))


def traffic_profile_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily traffic and entries per shop by month of year."""
    return traffic.month_of_year_profile(traffic.daily_traffic(_hourly(spark, folder)))


def forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day traffic and entries per shop and hour from the trailing 7 days."""
    return traffic.forecast_next_day(_hourly(spark, folder))


def top_days(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve busiest days of each shop."""
    return traffic.top_days(traffic.daily_traffic(_hourly(spark, folder)))


def brand_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, the four leading visitor brands and the rest as 'other'."""
    return reports.brand_share(Footfall(spark, folder).profiles)


def dwell_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, visitors by band of mean stay."""
    return reports.dwell_distribution(Footfall(spark, folder).profiles)


def shop_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Entry rate, mean stay and visits for every registered shop."""
    ff = Footfall(spark, folder)
    return reports.shop_scorecard(ff.flow, ff.visits, ff.table("shops"))


def visitor_report(spark: SparkSession, folder: str) -> DataFrame:
    """The visitor list of one owner's shops, ordered by stay."""
    ff = Footfall(spark, folder)
    checkpoint_root(spark)
    return reports.visitor_report(ff.profiles, ff.table("shops"), REPORT_OWNER)


def page_visits(spark: SparkSession, folder: str) -> DataFrame:
    """One page (rows 101 to 150) of the visit log ordered by start, shop and device."""
    v = Footfall(spark, folder).visits
    order = [F.col("visit_start"), F.col("shop_id"), F.col("mac")]
    return reports.page(v, order, PAGE_OFFSET, PAGE_SIZE).select(
        "position", "shop_id", "mac", "visit_start", "stay_ms")


def flow_level_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow row with its crowding level."""
    return reports.flow_level_bands(Footfall(spark, folder).flow)


def visitors_by_brand_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor profiles whose brand starts with a chosen prefix."""
    return reports.brand_prefix_filter(Footfall(spark, folder).profiles, BRAND_PREFIXES)


def owner_flow_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Flow rows of the shops of a set of owners."""
    ff = Footfall(spark, folder)
    return reports.scope_to_owners(ff.flow, ff.table("shops"), SCOPE_OWNERS).select(*FLOW_COLUMNS)


def latest_flow_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """All flow rows at the latest time of the whole table."""
    return reports.latest_snapshot(Footfall(spark, folder).flow).select(*FLOW_COLUMNS)


def flow_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow row as the dashboard's JSON message."""
    return reports.flow_messages(Footfall(spark, folder).flow)


def flow_display_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Flow rows with rates rounded for display."""
    return reports.display_metrics(Footfall(spark, folder).flow.select(*FLOW_COLUMNS))


def time_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Flow times as epoch ms and text, and the date back as epoch ms."""
    return reports.time_formats(Footfall(spark, folder).flow)


def history_store_decode(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Hourly rows decoded from a key-value dump of stored daily totals."""
    return decode_daily_store(records)


OWNER_REPORT_HEADERS = {"shop_id": "Shop ID", "shop_name": "Shop name", "visitors": "Visitors",
                        "visits": "Visits", "entry_rate": "Entry rate"}


def rate_text(rate: str) -> Column:
    """A rate with two decimals; empty where it is null, which ``format_string`` would spell out."""
    return F.when(F.col(rate).isNotNull(), F.format_string("%.2f", F.round(rate, 2))).otherwise("")


def owner_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every owner's shop list with visitor figures, written as one CSV folder per owner.

    The finished list has a row per shop. It is stored once, and both the CSV files and the result are read from there.
    """
    ff = Footfall(spark, folder)
    shops = ff.table("shops").where(F.col("shop_owner").isNotNull())
    card = reports.shop_scorecard(ff.flow, ff.visits, shops)
    visitors = ff.profiles.groupBy("shop_id").agg(F.count("*").alias("visitors"))
    rows = (shops.select("shop_id", reports.normalize_owner(F.col("shop_owner")).alias("owner"))
            .join(card, "shop_id", "left").join(visitors, "shop_id", "left"))
    text = rows.select(
        "owner",
        F.col("shop_id").cast("string").alias("shop_id"),
        F.coalesce("shop_name", F.lit("")).alias("shop_name"),
        F.coalesce("visitors", F.lit(0)).cast("string").alias("visitors"),
        F.col("visits").cast("string").alias("visits"),
        rate_text("entry_rate").alias("entry_rate"))
    path = work_path(spark, "owner-reports")
    write_table(text, f"{path}-rows")
    stored = read_back(spark, f"{path}-rows", text.columns, text.schema)
    export_report(stored, OWNER_REPORT_HEADERS, path, partition_by=["owner"])
    return stored


def shop_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every owner's shops ranked by entry rate, by mean stay and by number of visits."""
    return analysis.shop_ranking(shop_scorecard(spark, folder), Footfall(spark, folder).table("shops"))


def visitor_list_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every visitor's place in the list of the shop's owner, by visit cycle and by length of the maker's name."""
    ff = Footfall(spark, folder)
    owned = ff.table("shops").where("shop_owner IS NOT NULL").select("shop_id", reports.normalize_owner(F.col("shop_owner")).alias("owner"))
    rows = ff.profiles.join(owned, "shop_id").select("owner", "shop_id", "mac", "brand", "visit_cycle_ms")
    ties = [F.col("shop_id"), F.col("mac")]
    by_cycle = with_places(rows, ["owner"], [F.col("visit_cycle_ms").asc_nulls_last(), *ties], "by_cycle")
    return with_places(by_cycle, ["owner"], [F.length("brand"), *ties], "by_brand")
