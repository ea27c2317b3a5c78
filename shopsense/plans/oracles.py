"""Query name to its SQL restatement (DuckDB dialect, views named like the tables)."""

from shopsense.plans import exams_sql, footfall_sql, orders_sql

ORACLES = {
    "ingest_probe_reports": footfall_sql.INGESTED_SIGHTINGS_SQL,
    "sighting_settings": footfall_sql.SETTLED_SIGHTINGS_SQL,
    "daily_probe_footfall": footfall_sql.DAILY_PROBE_FOOTFALL_SQL,
    "footfall_flow": footfall_sql.FOOTFALL_FLOW_SQL,
    "visit_log": footfall_sql.VISIT_LOG_SQL,
    "visit_cycles": footfall_sql.VISIT_CYCLES_SQL,
    "visitor_profiles": footfall_sql.VISITOR_PROFILES_SQL,
    "shop_visitor_mix": footfall_sql.SHOP_VISITOR_MIX_SQL,
    "device_brands": footfall_sql.DEVICE_BRANDS_SQL,
    "hourly_traffic": footfall_sql.HOURLY_TRAFFIC_SQL,
    "daily_traffic": footfall_sql.DAILY_TRAFFIC_SQL,
    "repurchase_intervals": orders_sql.REPURCHASE_INTERVALS_SQL,
    "order_action_attribution": orders_sql.ORDER_ACTION_ATTRIBUTION_SQL,
    "review_score_counts": orders_sql.REVIEW_SCORE_COUNTS_SQL,
    "comment_epoch_nanos": orders_sql.COMMENT_EPOCH_NANOS_SQL,
    "order_day_index": orders_sql.ORDER_DAY_INDEX_SQL,
    "member_null_fill": orders_sql.MEMBER_NULL_FILL_SQL,
    "member_complete_rows": orders_sql.MEMBER_COMPLETE_ROWS_SQL,
    "order_star_join": orders_sql.ORDER_STAR_JOIN_SQL,
    "frequent_order_values": orders_sql.FREQUENT_ORDER_VALUES_SQL,
    "repurchase_cycle_by_sku": orders_sql.REPURCHASE_CYCLE_BY_SKU_SQL,
    "exam_cell_cleaning": exams_sql.EXAM_CELL_CLEANING_SQL,
    "exam_item_cardinality": exams_sql.EXAM_ITEM_CARDINALITY_SQL,
    "exam_constant_items": exams_sql.EXAM_CONSTANT_ITEMS_SQL,
}
