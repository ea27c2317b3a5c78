"""Every query with a SQL restatement gives the same rows as DuckDB at sf0.01."""

import os

import pytest

from shopsense.plans import exams, footfall, orders, reports
from shopsense.plans.oracles import ORACLES
from tests.compare import duckdb_result, same_rows

JOBS = {
    "ingest_probe_reports": footfall.ingest_probe_reports,
    "sighting_settings": footfall.sighting_settings,
    "daily_probe_footfall": footfall.daily_probe_footfall,
    "footfall_flow": footfall.footfall_flow,
    "visit_log": footfall.visit_log,
    "visit_cycles": footfall.visit_cycles,
    "visitor_profiles": footfall.visitor_profiles,
    "shop_visitor_mix": footfall.shop_visitor_mix,
    "device_brands": footfall.device_brands,
    "hourly_traffic": reports.hourly_traffic,
    "daily_traffic": reports.daily_traffic,
    "repurchase_intervals": orders.repurchase_intervals,
    "order_action_attribution": orders.order_action_attribution,
    "review_score_counts": orders.review_score_counts,
    "comment_epoch_nanos": orders.comment_epoch_nanos,
    "order_day_index": orders.order_day_index,
    "member_null_fill": orders.member_null_fill,
    "member_complete_rows": orders.member_complete_rows,
    "order_star_join": orders.order_star_join,
    "frequent_order_values": orders.frequent_order_values,
    "repurchase_cycle_by_sku": orders.repurchase_cycle_by_sku,
    "exam_cell_cleaning": exams.exam_cell_cleaning,
    "exam_item_cardinality": exams.exam_item_cardinality,
    "exam_constant_items": exams.exam_constant_items,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    ok, why = same_rows(JOBS[name](spark, folder), duckdb_result(folder, ORACLES[name]))
    assert ok, why
