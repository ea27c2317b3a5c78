"""Order and member results restated in SQL (DuckDB dialect), to check the Spark jobs."""

REPURCHASE_INTERVALS_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM order_log)
SELECT o_id, user_id, sku_id, timezone('UTC', o_date) AS o_date,
       timezone('UTC', lag(o_date) OVER w) AS prev_date,
       CAST(date_diff('day', CAST(timezone('UTC', lag(o_date) OVER w) AS DATE),
                      CAST(timezone('UTC', o_date) AS DATE)) AS INTEGER) AS interval_days
FROM o WINDOW w AS (PARTITION BY user_id, sku_id ORDER BY o_date, o_id)
"""

ORDER_ACTION_ATTRIBUTION_SQL = rf"""
WITH iv AS ({REPURCHASE_INTERVALS_SQL}),
a AS (SELECT user_id, sku_id, timezone('UTC', a_date) AS a_date, a_type, a_num FROM user_actions),
m AS (
  SELECT iv.o_id, iv.user_id, iv.sku_id, iv.o_date, a.a_date, a.a_type, a.a_num,
         CAST(date_diff('day', CAST(a.a_date AS DATE), CAST(iv.o_date AS DATE)) AS INTEGER) AS days_before
  FROM a JOIN iv ON iv.user_id = a.user_id AND iv.sku_id = a.sku_id
   AND a.a_date <= iv.o_date AND (iv.prev_date IS NULL OR iv.prev_date < a.a_date)
)
SELECT * FROM m
UNION ALL
SELECT o_id, user_id, sku_id, o_date, NULL, NULL, NULL, NULL FROM iv WHERE o_id NOT IN (SELECT o_id FROM m)
"""

REVIEW_SCORE_COUNTS_SQL = "SELECT score_level, count(*) AS comments FROM order_comments GROUP BY score_level"

COMMENT_EPOCH_NANOS_SQL = "SELECT user_id, o_id, epoch_ms(comment_create_tm) * 1000000 AS epoch_ns FROM order_comments"

ORDER_DAY_INDEX_SQL = r"""
SELECT day, CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT CAST(timezone('UTC', o_date) AS DATE) AS day FROM order_log)
"""

MEMBER_NULL_FILL_SQL = r"""
SELECT user_id, coalesce(age, '') AS age, coalesce(sex, 0) AS sex, coalesce(user_lv_cd, 0) AS user_lv_cd,
       timezone('UTC', user_reg_tm) AS user_reg_tm
FROM member_profiles
"""

MEMBER_COMPLETE_ROWS_SQL = r"""
SELECT user_id, age, sex, user_lv_cd, timezone('UTC', user_reg_tm) AS user_reg_tm FROM member_profiles
WHERE user_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND user_lv_cd IS NOT NULL
  AND user_reg_tm IS NOT NULL
"""

ORDER_STAR_JOIN_SQL = r"""
SELECT o.o_id, o.user_id, o.sku_id, timezone('UTC', o.o_date) AS o_date, o.o_sku_num, m.age, m.sex, m.user_lv_cd,
       p.price, p.cate
FROM order_log o JOIN member_profiles m USING (user_id) JOIN sku_catalog p USING (sku_id)
"""

FREQUENT_ORDER_VALUES_SQL = r"""
WITH cells AS (
  SELECT 'sku_id' AS column_name, CAST(sku_id AS VARCHAR) AS value FROM order_log
  UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR) FROM order_log
  UNION ALL SELECT 'o_area', CAST(o_area AS VARCHAR) FROM order_log
),
total AS (SELECT count(*) AS n FROM order_log)
SELECT column_name, value, count(*) AS rows, count(*) / any_value(total.n) AS share
FROM cells, total WHERE value IS NOT NULL
GROUP BY column_name, value HAVING count(*) >= 0.01 * any_value(total.n)
"""

REPURCHASE_CYCLE_BY_SKU_SQL = rf"""
WITH iv AS ({REPURCHASE_INTERVALS_SQL}),
per_user AS (SELECT sku_id, user_id, count(*) AS n FROM iv GROUP BY ALL)
SELECT p.sku_id, CAST(sum(n) AS BIGINT) AS orders, count(*) AS buyers, count_if(n >= 2) AS repeat_buyers,
       (SELECT avg(interval_days) FROM iv WHERE iv.sku_id = p.sku_id) AS mean_interval_days
FROM per_user p GROUP BY p.sku_id
"""
