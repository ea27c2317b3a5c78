"""Facts appended by day, and analyses of visits, entries, shops and unreadable input, on small hand-made rows."""

import os
from datetime import date, datetime, timedelta

from shopsense.operators import analysis
from shopsense.plans import footfall
from shopsense.plans.footfall import Footfall
from shopsense.session import work_path
from shopsense.sources.probe_reports import read_report_lines

SETTLED = ("shop_id long, mmac string, mac string, ts timestamp, range_m double, visit_time_split int, "
           "visit_cycle int, activity_degree int, kept boolean, in_shop boolean")


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_days_in_any_order_and_repeated_equal_the_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    flow, log = footfall.footfall_flow(spark, folder), footfall.visit_log(spark, folder)
    days = [r[0] for r in flow.selectExpr("date(time) as day").distinct().orderBy("day").collect()]
    path = work_path(spark, "appended")
    ff = Footfall(spark, folder)
    footfall.append_days(ff, path, f"{path}-visits", [*reversed(days)])
    footfall.append_days(Footfall(spark, folder), path, f"{path}-visits", days[1:3])
    assert same(flow, spark.read.parquet(path))
    assert same(log, spark.read.parquet(f"{path}-visits"))


def test_sightings_are_stored_where_they_are_read_unless_days_are_wanted(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plain, by_date = Footfall(spark, folder), Footfall(spark, folder)
    plain.store_sightings()
    by_date.store_sightings(by_date=True)
    assert not any("/date=" in f for f in plain.sightings.inputFiles())
    assert all("/date=" in f for f in by_date.sightings.inputFiles())
    assert same(plain.sightings, by_date.sightings)


def test_retention_counts_a_visitor_once_a_month_and_again_after_a_gap(spark):
    starts = [("a", 1, 5), ("a", 1, 9), ("a", 3, 1), ("b", 1, 31), ("c", 2, 1)]
    visits = spark.createDataFrame([(1, m, datetime(2026, month, day)) for m, month, day in starts], "shop_id long, mac string, visit_start timestamp")
    got = {(r.cohort_month.month, r.month.month): (r.cohort, r.visitors, r.share) for r in analysis.visitor_retention(visits).collect()}
    assert got == {(1, 1): (2, 2, 1.0), (1, 2): (2, 0, 0.0), (1, 3): (2, 1, 0.5), (2, 2): (1, 1, 1.0), (2, 3): (1, 0, 0.0)}


def test_entries_need_a_sighting_nearer_than_the_distance(spark):
    t = datetime(2026, 1, 1)
    rows = [(1, "p", mac, t + timedelta(seconds=i), r, 10, 1, 1, kept, False)
            for i, (mac, r, kept) in enumerate([("a", 9.0, True), ("a", 2.0, True), ("b", None, True), ("c", 0.5, False)])]
    got = {r.visit_range: (r.entered, r.entry_rate) for r in analysis.entries_by_range(spark.createDataFrame(rows, SETTLED)).collect()}
    assert len(got) == 20 and got[2] == (0, 0.0) and got[3] == (1, 0.5) and got[20] == (1, 0.5)


def test_ranking_puts_missing_values_last_and_breaks_ties_by_shop(spark):
    card = spark.createDataFrame([(1, 0.5, None, 0), (2, 0.5, 10.0, 4), (3, None, 20.0, 4), (4, 1.0, 1.0, 9)],
                                 "shop_id long, entry_rate double, mean_stay_ms double, visits long")
    shops = spark.createDataFrame([(1, "Ann "), (2, "ann"), (3, "ANN"), (4, None)], "shop_id long, shop_owner string")
    got = {r.shop_id: (r.owner, r.by_entry_rate, r.by_stay, r.by_visits) for r in analysis.shop_ranking(card, shops).collect()}
    assert got == {1: ("ann", 1, 3, 3), 2: ("ann", 2, 2, 1), 3: ("ann", 3, 1, 2)}


def test_unreadable_elements_are_counted_under_their_first_reason(spark, tmp_path):
    """The lines are made up: one good report, one with unreadable elements and two that are no reports."""
    lines = ['{"ingest_seq": 1, "ingest_ts": "2025-10-02T00:00:00.000001Z", "mmac": " AA ", "time": "Wed Oct  1 13:07:00 2025", '
             '"data": [{"mac": "f45c.89ab.cdef", "rssi": " -5 "}, {"mac": "unknown"}, null], "extra": 1}',
             '{"ingest_seq": 2, "ingest_ts": "2025-10-03T00:00:00Z", "time": "", "data": [{"mac": "unknown"}]}', '{"ingest_seq": 3, "mm', "[]"]
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.json").write_text("\n".join(lines))
    reports, unreadable = read_report_lines(spark, str(folder))
    assert sorted(r.line for r in unreadable.collect()) == sorted(lines[2:])
    sightings, quarantine = footfall.ingest_reports(spark, reports)
    assert [tuple(r) for r in sightings.collect()] == [(1, "aa", "f4:5c:89:ab:cd:ef", datetime(2025, 10, 1, 13, 7), -5, None)]
    assert {tuple(r) for r in analysis.quarantine_counts(quarantine).collect()} == {
        ("aa", date(2025, 10, 2), "bad_mac", 2), (None, date(2025, 10, 3), "bad_time", 1)}
    stored = spark.read.parquet(*sightings.inputFiles()).where("reason is null")
    assert stored.count() == 1 and stored.where("el is not null").isEmpty()  # a valid element isn't stored twice
    assert {r.element and r.element.mac for r in quarantine.collect()} == {"unknown", None}


def test_an_empty_folder_of_lines_has_no_sightings(spark, tmp_path):
    assert footfall.ingest_report_lines(spark, str(tmp_path)).isEmpty()
