"""Report ingest: repeated deliveries, element validity and the quarantine."""

import datetime as dt

from shopsense.operators import ingest
from shopsense.sources.probe_reports import STORED_REPORT

ARRIVED = dt.datetime(2025, 10, 1, 13, 8, 0)


def _report(seq, arrived, time_text, data, mmac="2A:5E:10:00:1E:EF"):
    return (seq, arrived, "1", mmac, "3", "net", "00:00:00:00:00:00", time_text, "1.0", "2.0", "addr", data)


def _el(mac, rssi="-40", rng="1.5"):
    return (mac, rssi, rng, "", "", "", "")


def test_dedup_flatten_and_quarantine(spark):
    # Made-up reports: one delivered twice, one with a reset clock, one with no data.
    good = [_el("F4-5C-89-AB-CD-EF"), _el("f45c.89ab.cdef", " -60 ", None), _el("unknown"),
            _el("f4:5c:89:00:00:01", "NaN"), _el("f4:5c:89:00:00:02", "", "x")]
    rows = [
        _report(1, ARRIVED, "Wed Oct  1 13:07:00 2025", good),
        _report(2, ARRIVED + dt.timedelta(minutes=10), "Wed Oct  1 13:07:00 2025", good),
        _report(3, ARRIVED, "Thu Jan  1 00:00:00 1970", [_el("f4:5c:89:00:00:03")]),
        _report(4, ARRIVED, "Wed Oct  1 13:07:00 2025", []),
        _report(5, ARRIVED, "Wed Oct  1 13:07:00 2025", None),
    ]
    reports = spark.createDataFrame(rows, STORED_REPORT)
    elements = ingest.report_elements(ingest.first_deliveries(reports))
    sights = ingest.sightings_from_elements(elements).orderBy("mac").collect()
    assert [(s.ingest_seq, s.mmac, s.mac, s.rssi, s.range_m) for s in sights] == [
        (1, "2a:5e:10:00:1e:ef", "f4:5c:89:ab:cd:ef", -40, 1.5),
        (1, "2a:5e:10:00:1e:ef", "f4:5c:89:ab:cd:ef", -60, None)]
    assert sights[0].ts == dt.datetime(2025, 10, 1, 13, 7)
    reasons = sorted((q.ingest_seq, q.reason) for q in ingest.quarantine_from_elements(elements).collect())
    assert reasons == [(1, "bad_mac"), (1, "bad_rssi"), (1, "bad_rssi"), (3, "bad_time")]
    groups = ingest.delivery_groups(reports).where("copies > 1").collect()
    assert [(g.first_seq, g.copies) for g in groups] == [(1, 2)]


def test_only_reports_with_copies_are_compared_whole(spark):
    data = [_el("f4:5c:89:00:00:01")]
    clock = "Wed Oct  1 13:07:00 2025"
    rows = [_report(3, ARRIVED, clock, data), _report(1, ARRIVED, clock, data), _report(2, ARRIVED, clock, data, None),
            _report(4, ARRIVED, clock, None), _report(5, ARRIVED, None, None), _report(6, ARRIVED, None, None)]
    reports = spark.createDataFrame(rows, STORED_REPORT)
    single, repeated = ingest.split_by_repeats(reports)
    assert sorted(r.ingest_seq for r in single.collect()) == [2, 4]
    assert sorted(r.ingest_seq for r in repeated.collect()) == [1, 3, 5, 6]
    assert sorted(r.ingest_seq for r in ingest.first_deliveries(reports).collect()) == [1, 2, 4, 5]
