"""Small hand-made rows for cases that the tables rarely hold."""

from datetime import date, datetime

from pyspark.sql import functions as F

from shopsense.operators.ingest import report_elements
from shopsense.operators.quality import quality_profile
from shopsense.operators.sequences import repurchase_intervals, repurchase_lists
from shopsense.plans.reports import rate_text
from shopsense.sources.probe_reports import STORED_REPORT


def test_repurchase_lists_follow_the_date(spark):
    orders = spark.createDataFrame(
        [(9, 1, 1, datetime(2026, 1, 1), 0, 1), (2, 1, 1, datetime(2026, 1, 5), 0, 1), (1, 1, 1, datetime(2026, 1, 5), 0, 1)],
        "o_id long, user_id long, sku_id long, o_date timestamp, o_area int, o_sku_num int")
    row = repurchase_lists(repurchase_intervals(orders)).first()
    assert [o.o_id for o in row.orders] == [9, 1, 2]
    assert row.orders[0].__fields__[:2] == ["o_id", "o_date"]


def test_missing_rate_is_empty(spark):
    rates = spark.createDataFrame([(0.126,), (None,)], "rate double")
    assert [r[0] for r in rates.select(rate_text("rate")).collect()] == ["0.13", ""]


def test_defects_of_reports_without_probe(spark):
    """A made-up report without a probe address still has its defects counted."""
    element = dict.fromkeys([f.name for f in STORED_REPORT["data"].dataType.elementType.fields])
    report = dict.fromkeys(STORED_REPORT.names) | {
        "ingest_seq": 1, "ingest_ts": datetime(2025, 10, 2), "time": "Wed Oct  1 13:07:00 2025", "data": [element]}
    reports = spark.createDataFrame([report], STORED_REPORT)
    sites = spark.createDataFrame([("aa:aa:aa:aa:aa:aa",)], "mmac string")
    row = quality_profile(reports, report_elements(reports), sites).first()
    assert (row.mmac, row.date, row.bad_mac, row.bad_rssi, row.null_range, row.bad_time) == (None, date(2025, 10, 2), 1, 1, 1, 0)


def test_times_are_parsed_before_elements_are_taken_apart(spark):
    reports = spark.createDataFrame([], STORED_REPORT)
    plan = report_elements(reports).where(F.col("reason").isNull())._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Generate")]
    assert "gettimestamp" not in above.lower() and "to_timestamp" not in above.lower()
