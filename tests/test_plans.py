"""Plan shape: no Python in the hot path, no cartesian products, filters and pruning reach the scan."""

import os

import pytest
from pyspark.sql import functions as F

from shopsense.operators.reports import page, with_global_position
from shopsense.plans import footfall, orders, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [footfall.daily_probe_footfall, footfall.visit_cycles, reports.hourly_traffic,
                                 reports.shop_scorecard, orders.repurchase_intervals])
def test_no_python_and_no_cartesian(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = orders.comment_epoch_nanos(spark, folder)
    plan = _plan(df)
    assert "score_level" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_global_position_matches_sorting(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g int, k string").repartition(5)
    got = [(r.position, r.g, r.k) for r in with_global_position(df, [F.desc("g"), F.asc("k")]).collect()]
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(got) == [(i + 1, g, k) for i, (g, k) in enumerate(want)]


def test_page_is_a_slice_of_the_order(spark):
    df = spark.createDataFrame([(i, f"x{i}") for i in range(500)], "v int, s string").repartition(4)
    got = [(r.position, r.v) for r in page(df, [F.col("v")], 100, 50).orderBy("position").collect()]
    assert got == [(i + 1, i) for i in range(100, 150)]
