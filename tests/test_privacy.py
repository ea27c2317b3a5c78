"""Old devices leave made-up reports; everything else stays."""

import datetime as dt
import os

from shopsense.operators.privacy import old_devices, purged_reports, without_devices
from shopsense.plans import privacy
from shopsense.sinks.tables import write_table

END = dt.datetime(2026, 3, 1)
OLD, EDGE, NEW = "02:00:00:00:00:01", "02:00:00:00:00:02", "02:00:00:00:00:03"


def test_old_devices_go(spark):
    day = dt.timedelta(days=1)
    made = [
        (1, END - 40 * day, [(OLD.upper(), "1"), (NEW, "2"), (None, "3"), ("?", "4")]), (2, END - 31 * day, [(OLD, "5")]),
        (3, END - 30 * day, [(EDGE, "6")]), (4, END - 50 * day, None), (5, END, [(NEW, "7"), None]), (6, END - 50 * day, [])]
    reports = spark.createDataFrame(made, "ingest_seq long, ingest_ts timestamp, data array<struct<mac:string,rssi:string>>")
    old = old_devices(reports)
    assert [r.mac for r in old.collect()] == [OLD]
    left = purged_reports(reports, old)
    assert {r.ingest_seq: r.data if r.data is None else [el and el.rssi for el in r.data] for r in left.collect()} == {
        1: ["2", "3", "4"], 2: [], 3: ["6"], 4: None, 5: ["7", None], 6: []}
    assert old_devices(left).count() == 0
    assert [r.mac for r in without_devices(spark.createDataFrame([(OLD,), (NEW,)], "mac string"), old).collect()] == [NEW]


def test_addresses_are_not_parsed_again_to_be_removed(spark):
    """One report spells the old device in three ways. Two reports share a number, one has none."""
    spellings = [OLD, OLD.replace(":", "-"), OLD.replace(":", "").upper(), NEW, " ", None]
    made = [(1, [(s, str(i)) for i, s in enumerate(spellings)]), (2, [(OLD, "a"), (NEW, "b")]), (2, [(OLD.upper(), "c"), None]), (None, [(OLD, "d")]), (3, None)]
    reports = spark.createDataFrame(made, "ingest_seq long, data array<struct<mac:string,rssi:string>>")
    left = purged_reports(reports, spark.createDataFrame([(OLD,)], "mac string"))
    assert sorted(((r.ingest_seq, r.data and [el and el.rssi for el in r.data]) for r in left.collect()), key=str) == [
        (1, ["3", "4", "5"]), (2, ["b"]), (2, [None]), (3, None), (None, ["d"])]
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    [removal] = [line for line in plan.splitlines() if "lambdafunction" in line]
    assert "unhex" in plan and "unhex" not in removal


def test_profiles_are_built_from_the_stored_visits(spark, data_root, monkeypatch):
    read = {}

    def write(rows, path):
        read[path.rsplit("/", 1)[-1]] = rows.inputFiles()
        write_table(rows, path)

    monkeypatch.setattr(privacy, "write_table", write)
    privacy.purge_old_devices(spark, os.path.join(data_root, "sf0.001"))
    assert any("/visits/" in f for f in read["profiles"]) and not any("/sightings/" in f for f in read["profiles"])
