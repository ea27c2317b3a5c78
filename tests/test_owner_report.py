"""The owners' shop lists, from a few made-up reports."""

import datetime as dt

from shopsense.plans import reports
from shopsense.sinks.tables import write_table
from shopsense.sources.probe_reports import STORED_REPORT

PROBE = "aa:aa:aa:aa:aa:01"


def tables(spark, folder):
    """Shop 1 is listed twice, shop 2 has neither name nor visitors, shop 3 has no owner. The first report came twice."""
    heard = [{"mac": "02:00:00:00:00:01", "rssi": "-50", "range": "2"}, {"mac": "02:00:00:00:00:02", "rssi": "-50", "range": "50"}, None]
    made = [{"ingest_seq": seq, "ingest_ts": dt.datetime(2025, 10, 1, 14), "mmac": PROBE, "time": clock, "data": data} for seq, clock, data in [
        (1, "Wed Oct  1 13:07:00 2025", heard), (2, "Wed Oct  1 13:07:00 2025", heard), (3, "Wed Oct  1 13:50:00 2025", heard[:1]), (4, None, heard), (5, "Wed Oct  1 13:08:00 2025", None)]]
    element = dict.fromkeys(STORED_REPORT["data"].dataType.elementType.names)
    for report in made:
        report["data"] = report["data"] and [el and element | el for el in report["data"]]
    blank = dict.fromkeys(STORED_REPORT.names)
    write_table(spark.createDataFrame([blank | r for r in made], STORED_REPORT), f"{folder}/probe_reports.parquet")
    for name, rows, kind in [
            ("shops", [(1, "One", " Ann "), (1, "One", "ann"), (2, None, "BOB"), (3, "Three", None)], "shop_id long, shop_name string, shop_owner string"),
            ("probe_sites", [(1, 1, PROBE, None, None, None)], "site_id long, shop_id long, mmac string, lat double, lon double, addr string"),
            ("probe_settings", [], "property_id long, shop_id long, mmac string, visit_range double, visit_rssi int, visit_time_split string, visit_cycle string, activity_degree string, updated_at timestamp"),
            ("mac_vendors", [], "mac_prefix string, vendor_name string")]:
        write_table(spark.createDataFrame(rows, kind), f"{folder}/{name}.parquet")


def test_lists_are_stored_once_and_read_from_there(spark, tmp_path, monkeypatch):
    exported = []
    export = reports.export_report

    def watched(rows, *args, **kwargs):
        exported.append((rows.inputFiles(), args[1]))
        export(rows, *args, **kwargs)

    monkeypatch.setattr(reports, "export_report", watched)
    tables(spark, tmp_path)
    found = reports.owner_report_export(spark, str(tmp_path))
    [(read, path)] = exported
    assert read and not any("probe_reports" in f for f in [*read, *found.inputFiles()])
    # Figures of a shop that is listed twice come once for each pair of its rows.
    ann = ("ann", "1", "One", "1", "2", "0.67")
    assert sorted(map(tuple, found.collect())) == [ann] * 4 + [("bob", "2", "", "0", "0", "")]
    files = spark.read.option("header", True).csv(path)
    assert files.columns == ["Shop ID", "Shop name", "Visitors", "Visits", "Entry rate", "owner"]
    assert files.where("owner = 'ann'").count() == 4 and files.where("owner = 'bob'").first()["Visitors"] == "0"
