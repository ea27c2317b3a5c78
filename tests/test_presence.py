"""Occupancy, shared visitors, staff devices, silent probes and broken references on made-up rows."""

import datetime as dt
import random

from shopsense.operators import presence, quality, references

T0 = dt.datetime(2026, 1, 1)
H = dt.timedelta(hours=1)


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def visits(spark, rows):
    return spark.createDataFrame(rows, "shop_id long, mac string, visit_start timestamp, visit_end timestamp")


def test_peak_equals_count_at_each_instant(spark):
    rng, rows = random.Random(5), []
    for i in range(120):
        start = T0 + dt.timedelta(minutes=rng.randrange(0, 4000, 5))
        rows.append((i % 2, f"m{i}", start, start + dt.timedelta(minutes=rng.choice([0, 5, 60, 1500]))))
    expected = []
    for shop in (0, 1):
        own = [(a, b) for s, _, a, b in rows if s == shop]
        for day in {T0 + dt.timedelta(days=k) for k in range(6)}:
            instants = {max(a, day) for a, b in own if a < day + 24 * H and b >= day}
            if instants:
                peak, first = min((-sum(a <= t <= b for a, b in own), t) for t in instants)
                expected.append((shop, day.date(), -peak, first))
    assert tuples(presence.peak_occupancy(visits(spark, rows))) == sorted(expected, key=str)


def test_those_who_go_meet_those_who_come(spark):
    rows = [(1, "a", T0 + H, T0 + 2 * H), (1, "b", T0 + 2 * H, T0 + 2 * H), (1, "c", T0 + 23 * H, T0 + 24 * H)]
    assert tuples(presence.peak_occupancy(visits(spark, rows))) == [
        (1, dt.date(2026, 1, 1), 2, T0 + 2 * H), (1, dt.date(2026, 1, 2), 1, T0 + 24 * H)]


def test_shared_visitors(spark):
    rows = [(s, m, T0, T0) for s, m in [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (1, "b"), (2, "b"), (2, "c"), (4, "d")]]
    assert tuples(presence.shared_visitors(visits(spark, rows))) == [(1, 2, 2, 1.0, 2 / 3), (1, 3, 1, 0.5, 1.0), (2, 3, 1, 1 / 3, 1.0)]


def test_staff_are_left_out(spark):
    """Staff come on 9 of 10 days, a guest on 8; the second probe has too few days to tell."""
    heard = [(1, "p", "staff", d) for d in range(9)] + [(1, "p", "guest", d) for d in range(2, 10)] + [(2, "q", "x", d) for d in range(9)]
    settled = spark.createDataFrame([(*r[:3], T0 + r[3] * 24 * H, True) for r in heard], "shop_id long, mmac string, mac string, ts timestamp, kept boolean")
    residents = presence.resident_devices(settled)
    assert tuples(residents) == [(1, "staff")]
    log = spark.createDataFrame([(1, "staff", 9), (1, "guest", 10), (1, "guest", 30)], "shop_id long, mac string, stay_ms long")
    shops = settled.select("shop_id").distinct()
    assert tuples(presence.figures_without(residents, log, shops)) == [(1, 1, 1, 2, 20.0), (2, 0, 0, 0, None)]


def test_silent_probes(spark):
    sites = spark.createDataFrame([(1, 10, "AA"), (2, 11, "aa "), (3, 12, "bb"), (4, 13, "cc")], "site_id long, shop_id long, mmac string")
    times = [("aa", T0), ("AA", T0 + 24 * H), ("aa", T0 + 49 * H), ("aa", T0 + 50 * H), ("bb", T0 + 2 * H), ("other", T0 + 500 * H)]
    reports = spark.createDataFrame([(m, t.strftime("%a %b %d %H:%M:%S %Y"), t) for m, t in times], "mmac string, time string, ingest_ts timestamp")
    assert tuples(quality.probe_outages(sites, reports)) == [
        ("aa", 11, T0 + 24 * H, T0 + 49 * H, 25.0), ("bb", 12, T0 + 2 * H, None, 48.0), ("cc", 13, None, None, None)]


def test_references(spark):
    source = spark.createDataFrame([(" AA",), ("bb",), ("BB",), ("cc",), (None,)], "mmac string")
    target = spark.createDataFrame([("aa",), ("aa",), (None,)], "mmac string")
    checked = references.checked_values(source, target, "mmac")
    assert tuples(references.reference_counts(checked)) == [(5, 1, 3, 2)]
    assert tuples(references.orphan_rows(source, checked, "mmac")) == [("BB",), ("bb",), ("cc",)]
    assert tuples(references.reference_counts(checked.limit(0))) == [(0, 0, 0, 0)]
