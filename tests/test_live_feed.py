"""Messages of the live feed, and lines that are no report."""

import datetime as dt
import json

from shopsense.sources.probe_reports import parse_report_lines

AT = dt.datetime(2026, 1, 5, 10, 0, 3, tzinfo=dt.timezone.utc)


def test_only_single_objects_are_reports(spark):
    good = ['{"id":"1"}', ' {"id":"2","data":[{"mac":"x"}]} ', '{"id":"}]"}']
    bad = ['{"id":"1"} x', '{"id":"1"}] {"b":2}', '{"id":"1"}} {"b":2}', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '[{"id":"1"}]', "", "x", '{"id":"1"', '"id"']
    reports, unreadable = parse_report_lines(spark.createDataFrame([(x,) for x in good + bad], "value string"))
    assert [r.id for r in reports.collect()] == ["1", "2", "}]"]
    assert [r.line for r in unreadable.collect()] == bad
