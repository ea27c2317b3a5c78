"""Traffic, visitor and dashboard figures on a few made-up rows, worked out by hand."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from shopsense.operators import profiling, quality, reports, visitors


def values(df, *columns):
    """The rows as tuples, in a fixed order."""
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def flow(spark):
    return spark.sql("""SELECT * FROM VALUES
        (1L, 'p', TIMESTAMP'2025-10-01 13:07:03', 4L, 1L, 0.125D, CAST(NULL AS DOUBLE), 1.0D),
        (1L, 'p', TIMESTAMP'2025-10-01 23:59:57', 2L, 2L, 1.0D, 0.5D, 0.5D),
        (2L, 'q', TIMESTAMP'2025-10-01 23:59:57', 1L, 0L, 0.0D, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE))
        AS t(shop_id, mmac, time, total_flow, check_in_flow, check_in_rate, deep_visit_rate, shallow_visit_rate)""")


def test_brand_share_groups_the_rest(spark):
    brands = [(1, b) for b in "AAAABBFEDC"] + [(2, "Unknown")]
    share = reports.brand_share(spark.createDataFrame(brands, "shop_id long, brand string"))
    assert values(share) == [(1, "A", 4, 40.0), (1, "B", 2, 20.0), (1, "C", 1, 10.0), (1, "D", 1, 10.0),
                             (1, "other", 2, 20.0), (2, "Unknown", 1, 100.0)]


def test_dwell_bands_at_their_edges(spark):
    minute = 60_000
    stays = [(1, 10 * minute - 1, 1), (1, 20 * minute, 2), (1, 30 * minute, 1), (1, 60 * minute, 1), (1, 180 * minute, 1),
             (2, 180 * minute + 1, 1)]
    bands = reports.dwell_distribution(spark.createDataFrame(stays, "shop_id long, stay_ms long, visits long"))
    assert {r[:2]: r[2:] for r in values(bands)} == {
        (1, "0-10"): (1, 0.2), (1, "10-30"): (1, 0.2), (1, "30-60"): (1, 0.2), (1, "60-180"): (2, 0.4), (1, "180+"): (0, 0.0),
        (2, "0-10"): (0, 0.0), (2, "10-30"): (0, 0.0), (2, "30-60"): (0, 0.0), (2, "60-180"): (0, 0.0), (2, "180+"): (1, 1.0)}


def test_scorecard_keeps_shops_never_heard(spark, flow):
    visits = spark.createDataFrame([(1, 1000), (1, 3000)], "shop_id long, stay_ms long")
    shops = spark.createDataFrame([(1, "One"), (3, "Three")], "shop_id long, shop_name string")
    assert values(reports.shop_scorecard(flow, visits, shops)) == [(1, "One", 0.5, 2000.0, 2), (3, "Three", None, None, 0)]


def test_flow_levels_at_their_edges(spark):
    flows = spark.createDataFrame([(n,) for n in (0, 1, 5, 6, 10, 11, 30, 60, 90, 91)], "n long")
    assert [r[0] for r in flows.coalesce(1).select(reports.flow_level(F.col("n"))).collect()] == [
        None, "0-5", "0-5", "5-10", "5-10", "10-30", "10-30", "30-60", "60-90", "90+"]


def test_brand_prefixes_mind_case(spark):
    brands = spark.createDataFrame([(b,) for b in ("Koala", "koala", "Lantern", "XKo", "Unknown", None)], "brand string")
    assert values(reports.brand_prefix_filter(brands, ["Ko", "Lan", "Unknown"])) == [("Koala",), ("Lantern",), ("Unknown",)]


def test_owners_match_without_case_and_space(spark):
    shops = spark.createDataFrame([(1, "a", " Ann "), (2, "b", "ANN"), (3, "c", None), (4, "d", "bob")],
                                  "shop_id long, shop_name string, shop_owner string")
    facts = spark.createDataFrame([(i, i * 10) for i in (1, 2, 3, 4, 5)], "shop_id long, n long")
    assert values(reports.scope_to_owners(facts, shops, ["ann"])) == [(1, 10), (2, 20)]


def test_latest_snapshot_keeps_ties(flow):
    assert values(reports.latest_snapshot(flow), "shop_id", "total_flow") == [(1, 2), (2, 1)]


def test_messages_hold_the_row(flow):
    text = reports.flow_messages(flow).where("time < '2025-10-01 20:00:00'").first().message
    assert list(json.loads(text).items()) == [
        ("time", "1759324023000"), ("totalFlow", 4), ("checkInFlow", 1), ("checkInRatio", 0.125), ("deepVisitRatio", None), ("jumpRatio", 1.0)]


def test_display_values_and_times(flow):
    first = flow.where("time < '2025-10-01 20:00:00'")
    assert values(reports.display_metrics(first), "total_flow", "check_in_rate", "deep_visit_rate", "shallow_visit_rate") == [(4, 0.13, None, 1.0)]
    assert values(reports.time_formats(first), "time_ms", "time_text", "date_text", "date_ms") == [
        (1759324023000, "2025-10-01 13:07:03", "2025-10-01", 1759276800000)]


def test_probe_devices_count_kept_sightings(spark):
    settled = spark.sql("""SELECT * FROM VALUES ('p', 'aa:bb:cc:00:00:01', TIMESTAMP'2025-10-01 10:00:00', true),
        ('p', 'aa:bb:cc:00:00:01', TIMESTAMP'2025-10-01 12:00:00', true), ('p', 'aa:bb:cc:00:00:01', TIMESTAMP'2025-10-01 13:00:00', false),
        ('p', 'ff:ff:ff:00:00:01', TIMESTAMP'2025-10-01 11:00:00', true) AS t(mmac, mac, ts, kept)""")
    rules = spark.createDataFrame([("p", 1, "Street", 1.0, 2.0, 1)], "mmac string, shop_id long, addr string, lat double, lon double, activity_degree int")
    vendors = spark.createDataFrame([("AA-BB-CC", " Maker ")], "mac_prefix string, vendor_name string")
    found = visitors.probe_device_summary(settled, rules, vendors).withColumn("last", F.hour("last_time"))
    assert values(found, "mac", "shop_id", "brand", "last", "arise_times", "is_active") == [
        ("aa:bb:cc:00:00:01", 1, "Maker", 12, 2, True), ("ff:ff:ff:00:00:01", 1, "Unknown", 11, 1, False)]


def test_probe_listing_matches_any_case(spark):
    sites = spark.createDataFrame([(1, 7, "aa", "online", 3.0), (2, 8, "bb", "offline", None)],
                                  "site_id long, shop_id long, mmac string, state string, rate double")
    shops = spark.createDataFrame([(7, "Seven", "Ann ")], "shop_id long, shop_name string, shop_owner string")
    settings = spark.createDataFrame([(7, " AA"), (7, "aa"), (9, "bb")], "shop_id long, mmac string")
    deliveries = spark.createDataFrame([("AA",), ("aa",), ("cc",), (None,)], "mmac string")
    sightings = spark.sql("SELECT 'aa' AS mmac, TIMESTAMP'2025-10-01 10:00:00' AS ts FROM range(3)")
    listed = quality.probe_listing(sites, shops, settings, deliveries, sightings).withColumn("last", F.hour("last_time"))
    assert values(listed.drop("last_time")) == [
        (1, 7, "aa", "Seven", "Ann ", "online", 3.0, 2, 3, True, 10), (2, 8, "bb", None, None, "offline", None, 0, 0, False, None)]


def test_table_summary_of_numbers_and_times(spark):
    table = spark.sql("""SELECT * FROM VALUES (5L, TIMESTAMP'2025-10-01 10:00:00'), (-1L, NULL), (5L, TIMESTAMP'2025-10-02 00:00:00')
        AS t(n, at)""")
    assert values(profiling.table_summary(table)) == [
        ("at", 3, 2, 2, "2025-10-01 10:00:00", "2025-10-02 00:00:00"), ("n", 3, 3, 2, "-1", "5")]
