"""Health-check results restated in SQL (DuckDB dialect), to check the Spark jobs."""

# Three or more '.'-pieces (trailing empty pieces ignored) are cut before the first '.' at position 2+.
_MANY_DOTS = "length(regexp_replace(regexp_replace({v}, '\\.+$', ''), '[^.]', '', 'g')) >= 2"
_CUT = "{v}[1:strpos({v}[2:], '.')]"

EXAM_CELL_CLEANING_SQL = f"""
WITH r AS (SELECT vid, table_id, field_results, coalesce(field_results, '') AS v FROM exam_records)
SELECT vid, table_id, field_results,
  CASE WHEN contains(v, '<') OR contains(v, '>') THEN ''
       WHEN v = '-' THEN '0.0'
       WHEN {_MANY_DOTS.format(v='v')} THEN {_CUT.format(v='v')}
       ELSE v END AS cleaned
FROM r
"""

EXAM_ITEM_CARDINALITY_SQL = """
SELECT table_id, count(*) AS sum_num, count(DISTINCT coalesce(field_results, '')) AS distinct_num
FROM exam_records GROUP BY table_id
"""

EXAM_CONSTANT_ITEMS_SQL = """
SELECT table_id, count(*) AS sum_num, nullif(min(coalesce(field_results, '')), '') AS value
FROM exam_records GROUP BY table_id HAVING count(DISTINCT coalesce(field_results, '')) = 1
"""
