"""Threshold edges of the footfall rules on a small hand-built shop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsense.operators import flow, settings, visitors, visits

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def settled(spark):
    # One shop and probe; rules: range 10 m, signal -80, deep after 10 min, cycle 1 day, activity 1.
    rules = spark.createDataFrame(
        [("aa:aa:aa:aa:aa:01", 7, 1, 48.0, 2.0, "x", 10.0, -80, 10, 1, 1)],
        "mmac string, shop_id long, site_id long, lat double, lon double, addr string, visit_range double, "
        "visit_rssi int, visit_time_split int, visit_cycle int, activity_degree int")
    m = dt.timedelta(minutes=1)
    rows = [
        (1, "a", T0, -50, 5.0), (2, "a", T0 + 15 * m, -50, 4.0),          # a: 15 minutes, deep
        (3, "b", T0 + 5 * m, -80, 10.0),                                 # b: kept, on both edges, outside
        (4, "c", T0 + 10 * m, -81, 1.0),                                 # c: too weak, dropped
        (5, "d", T0 + 20 * m, -60, 9.9), (6, "d", T0 + 30 * m, -60, 3.0),  # d: exactly 10 minutes, shallow
        (7, "a", T0 + dt.timedelta(days=2), -55, 2.0),                   # a: second visit, stay 0
        (8, "e", T0, -50, None),                                         # e: unknown distance, not inside
    ]
    sights = spark.createDataFrame(
        [(seq, "aa:aa:aa:aa:aa:01", f"00:00:00:00:00:0{d}".replace(d, str(ord(d) - 96)), ts, r, rng)
         for seq, d, ts, r, rng in rows],
        "ingest_seq long, mmac string, mac string, ts timestamp, rssi int, range_m double")
    return settings.attach_rules(sights, rules)[0]


def test_kept_and_inside_edges(settled):
    got = {r.mac: (r.kept, r.in_shop) for r in settled.collect()}
    assert got["00:00:00:00:00:02"] == (True, False)
    assert got["00:00:00:00:00:03"] == (False, False)
    assert got["00:00:00:00:00:04"] == (True, True)
    assert got["00:00:00:00:00:05"] == (True, False)


def test_flow_and_depth_per_hour(settled):
    v = visits.visits_with_entry(settled)
    out = flow.user_visit_facts(settled, v, seconds=3600).orderBy("time").collect()
    first, second = out
    assert (first.total_flow, first.check_in_flow) == (4, 2)
    assert first.check_in_rate == pytest.approx(0.5)
    assert first.deep_visit_rate == pytest.approx(0.5) and first.shallow_visit_rate == pytest.approx(0.5)
    assert (second.total_flow, second.check_in_flow, second.deep_visit_rate) == (1, 1, 0.0)


def test_visits_and_profiles(spark, settled):
    v = visits.number_visits(visits.visits_with_entry(settled))
    vendors = spark.createDataFrame([("00:00:00", " Maker ")], "mac_prefix string, vendor_name string")
    prof = {r.mac: r for r in visitors.visitor_profiles(v, vendors).collect()}
    a, d = prof["00:00:00:00:00:01"], prof["00:00:00:00:00:04"]
    assert (a.visits, a.stay_ms, a.visit_cycle_ms, a.is_returning, a.is_active) == (2, 900000, 172800000, True, True)
    assert (d.visits, d.stay_ms, d.visit_cycle_ms, d.is_returning, d.is_active) == (1, 600000, None, False, False)
    assert a.brand == "Maker"
    assert set(prof) == {"00:00:00:00:00:01", "00:00:00:00:00:04"}


def test_gap_of_exactly_thirty_minutes_continues(spark):
    s = spark.createDataFrame(
        [("p", 1, "m", T0 + dt.timedelta(minutes=k), 10, 1, 1, True) for k in (0, 30, 61, 91, 122)],
        "mmac string, shop_id long, mac string, ts timestamp, visit_time_split int, visit_cycle int, "
        "activity_degree int, in_shop boolean")
    v = visits.visits_with_entry(s, chunk_seconds=3600).orderBy("visit_start").collect()
    assert [(x.sightings, x.stay_ms) for x in v] == [(2, 1_800_000), (2, 1_800_000), (1, 0)]


def test_chunking_does_not_change_visits(spark, settled):
    small = visits.visits_with_entry(settled, chunk_seconds=60)
    large = visits.visits_with_entry(settled, chunk_seconds=86400 * 30)
    assert sorted(small.collect()) == sorted(large.collect())


def plan_of(frame, capsys):
    frame.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[-1]


def test_single_sightings_are_shuffled_once_for_windows_and_never_sorted_for_visits(settled, capsys):
    runs = plan_of(visits.visit_runs(settled), capsys)
    assert "partial_min(ts" in runs and "Window" not in runs
    assert plan_of(flow.flow_counts(settled), capsys).count("Exchange hashpartitioning") == 1


def test_probes_that_hear_a_device_in_turn_see_one_visit(spark):
    """Two probes with rules of their own; the visit crosses stretches of time, and its first minute has a tie."""
    heard = [("q", 20, 5), ("p", 30, 5), ("p", 10, 20), ("q", 20, 34), ("q", 20, 64), ("p", 10, 95)]
    s = spark.createDataFrame([(p, 1, "m", T0 + dt.timedelta(minutes=k), split, 1, 1, True) for p, split, k in heard],
                              "mmac string, shop_id long, mac string, ts timestamp, visit_time_split int, visit_cycle int, "
                              "activity_degree int, in_shop boolean")
    v = visits.visits_with_entry(s).orderBy("visit_start").collect()
    assert [(x.entry_mmac, x.entry_time_split, x.sightings, x.stay_ms) for x in v] == [("p", 30, 5, 59 * 60_000), ("p", 10, 1, 0)]


def test_brand_lookup_ignores_case_and_separators(spark):
    vendors = spark.createDataFrame([("F4-5C-89", "Fruit"), ("aa:bb:cc", None), ("dd:ee:ff", "  ")],
                                    "mac_prefix string, vendor_name string")
    devices = spark.createDataFrame([("f4:5c:89:00:00:01",), ("aa:bb:cc:00:00:01",), ("dd:ee:ff:00:00:01",),
                                     ("01:02:03:00:00:01",)], "mac string")
    got = dict(visitors.with_brand(devices, vendors).select("mac", "brand").collect())
    assert got == {"f4:5c:89:00:00:01": "Fruit", "aa:bb:cc:00:00:01": "Unknown",
                   "dd:ee:ff:00:00:01": "Unknown", "01:02:03:00:00:01": "Unknown"}
