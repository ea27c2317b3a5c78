"""The footfall results restated in SQL (DuckDB dialect) over the raw tables.

Used to check the Spark jobs: the same rules written a second, independent
way. Each constant is a complete query over views named like the tables.
"""

# Shared steps: first deliveries, typed sightings, probe rules, settled sightings.
SETTLED_STEPS_SQL = r"""
deliveries AS (
  SELECT min(ingest_seq) AS ingest_seq, arg_min(ingest_ts, ingest_seq) AS ingest_ts, mmac, time, data
  FROM probe_reports GROUP BY id, mmac, rate, wssid, wmac, time, lat, lon, addr, data
),
elements AS (
  SELECT ingest_seq, timezone('UTC', ingest_ts) AS arrived, lower(trim(mmac)) AS mmac,
         try_strptime(regexp_extract(regexp_replace(trim(time), ' +', ' ', 'g'), '^[A-Za-z]+ (.+)$', 1),
                      '%b %d %H:%M:%S %Y') AS clock,
         unnest(data) AS el
  FROM deliveries
),
typed AS (
  SELECT ingest_seq, mmac,
         CASE WHEN clock BETWEEN arrived - INTERVAL 7 DAY AND arrived + INTERVAL 1 HOUR THEN clock END AS ts,
         lower(regexp_replace(el.mac, '[:.\-]', '', 'g')) AS h,
         CASE WHEN regexp_full_match(trim(el.rssi), '[+-]?[0-9]+') THEN TRY_CAST(trim(el.rssi) AS INTEGER) END AS rssi,
         TRY_CAST(trim(el."range") AS DOUBLE) AS range_m
  FROM elements
),
sightings AS (
  SELECT ingest_seq, mmac,
         h[1:2] || ':' || h[3:4] || ':' || h[5:6] || ':' || h[7:8] || ':' || h[9:10] || ':' || h[11:12] AS mac,
         ts, rssi, range_m
  FROM typed
  WHERE ts IS NOT NULL AND rssi IS NOT NULL AND regexp_full_match(h, '[0-9a-f]{12}')
),
registry AS (
  SELECT lower(trim(mmac)) AS mmac, arg_max(shop_id, site_id) AS shop_id FROM probe_sites GROUP BY 1
),
latest AS (
  SELECT * FROM (
    SELECT *, lower(trim(mmac)) AS m,
           row_number() OVER (PARTITION BY shop_id, lower(trim(mmac)) ORDER BY updated_at DESC, property_id DESC) AS rn
    FROM probe_settings) WHERE rn = 1
),
rules AS (
  SELECT r.mmac, r.shop_id,
    coalesce(s.visit_range, 10.0) AS visit_range,
    coalesce(s.visit_rssi, -80) AS visit_rssi,
    coalesce(CASE WHEN regexp_full_match(trim(s.visit_time_split), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(s.visit_time_split) AS INTEGER) END, 10) AS visit_time_split,
    coalesce(CASE WHEN regexp_full_match(trim(s.visit_cycle), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(s.visit_cycle) AS INTEGER) END, 1) AS visit_cycle,
    coalesce(CASE WHEN regexp_full_match(trim(s.activity_degree), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(s.activity_degree) AS INTEGER) END, 1) AS activity_degree
  FROM registry r LEFT JOIN latest s ON s.shop_id = r.shop_id AND s.m = r.mmac
),
settled AS (
  SELECT s.ingest_seq, s.mmac, s.mac, s.ts, s.rssi, s.range_m, r.shop_id, r.visit_range, r.visit_rssi,
         r.visit_time_split, r.visit_cycle, r.activity_degree,
         s.rssi >= r.visit_rssi AS kept,
         s.rssi >= r.visit_rssi AND coalesce(s.range_m < r.visit_range, false) AS in_shop
  FROM sightings s JOIN rules r USING (mmac)
),
marked AS (
  SELECT shop_id, mac, ts, mmac, visit_time_split, visit_cycle, activity_degree,
    CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_visit
  FROM settled WHERE in_shop
  WINDOW w AS (PARTITION BY shop_id, mac ORDER BY ts)
),
numbered AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY shop_id, mac ORDER BY ts, new_visit DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM marked
),
visits AS (
  SELECT shop_id, mac, min(ts) AS visit_start, max(ts) AS visit_end,
         CAST(epoch_ms(max(ts)) - epoch_ms(min(ts)) AS BIGINT) AS stay_ms,
         first(mmac ORDER BY ts, mmac) AS entry_mmac, count(*) AS sightings,
         first(visit_time_split ORDER BY ts, mmac) AS split,
         first(visit_cycle ORDER BY ts, mmac) AS cycle,
         first(activity_degree ORDER BY ts, mmac) AS activity
  FROM numbered GROUP BY shop_id, mac, v
),
cycles AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS visit_no,
         epoch_ms(visit_start) - epoch_ms(lag(visit_start) OVER w) AS since_prev_ms
  FROM visits WINDOW w AS (PARTITION BY shop_id, mac ORDER BY visit_start)
),
vendors AS (
  SELECT replace(lower(trim(mac_prefix)), '-', ':') AS prefix, min(trim(vendor_name)) AS name
  FROM mac_vendors GROUP BY 1
),
profiles AS (
  SELECT c.shop_id, c.mac,
    CASE WHEN v.name IS NULL OR v.name = '' THEN 'Unknown' ELSE v.name END AS brand,
    min(visit_start) AS first_time, max(visit_start) AS recent_time,
    CAST(sum(stay_ms) AS BIGINT) AS stay_ms, count(*) AS visits,
    arg_max(since_prev_ms, visit_start) AS visit_cycle_ms,
    coalesce(max(since_prev_ms) > CAST(arg_max(cycle, visit_start) AS BIGINT) * 86400000, false) AS is_returning,
    count(*) > arg_max(activity, visit_start) AS is_active
  FROM cycles c LEFT JOIN vendors v ON v.prefix = c.mac[1:8]
  GROUP BY c.shop_id, c.mac, v.name
)
"""

INGESTED_SIGHTINGS_SQL = f"WITH {SETTLED_STEPS_SQL} SELECT ingest_seq, mmac, mac, ts, rssi, range_m FROM sightings"

SETTLED_SIGHTINGS_SQL = f"WITH {SETTLED_STEPS_SQL} SELECT * FROM settled"

DAILY_PROBE_FOOTFALL_SQL = f"""WITH {SETTLED_STEPS_SQL},
per_device AS (
  SELECT shop_id, mmac, CAST(ts AS DATE) AS date, mac, bool_or(in_shop) AS inside
  FROM settled WHERE kept GROUP BY ALL
)
SELECT shop_id, mmac, date, count(*) AS total_flow, count_if(inside) AS check_in_flow,
       count_if(inside) / count(*) AS check_in_rate
FROM per_device GROUP BY shop_id, mmac, date
"""

FOOTFALL_FLOW_SQL = f"""WITH {SETTLED_STEPS_SQL},
per_device AS (
  SELECT shop_id, mmac, make_timestamp(epoch_us(ts) - epoch_us(ts) % 3000000) AS time, mac,
         bool_or(in_shop) AS inside
  FROM settled WHERE kept GROUP BY ALL
),
counts AS (
  SELECT shop_id, mmac, time, count(*) AS total_flow, count_if(inside) AS check_in_flow
  FROM per_device GROUP BY ALL
),
rates AS (
  SELECT shop_id, entry_mmac AS mmac,
         make_timestamp(epoch_us(visit_start) - epoch_us(visit_start) % 3000000) AS time,
         avg(CASE WHEN stay_ms > split * 60000 THEN 1.0 ELSE 0.0 END) AS deep_visit_rate
  FROM visits GROUP BY ALL
)
SELECT c.shop_id, c.mmac, c.time, c.total_flow, c.check_in_flow, c.check_in_flow / c.total_flow AS check_in_rate,
       r.deep_visit_rate, 1 - r.deep_visit_rate AS shallow_visit_rate
FROM counts c LEFT JOIN rates r USING (shop_id, mmac, time)
"""

VISIT_LOG_SQL = f"""WITH {SETTLED_STEPS_SQL}
SELECT shop_id, mac, visit_start, visit_end, stay_ms, entry_mmac, sightings, visit_no FROM cycles
"""

VISIT_CYCLES_SQL = f"""WITH {SETTLED_STEPS_SQL}
SELECT shop_id, mac, visit_start, visit_no, CAST(since_prev_ms AS BIGINT) AS since_prev_ms FROM cycles
"""

VISITOR_PROFILES_SQL = f"""WITH {SETTLED_STEPS_SQL}
SELECT shop_id, mac, brand, first_time, recent_time, stay_ms, visits, CAST(visit_cycle_ms AS BIGINT) AS visit_cycle_ms,
       is_returning, is_active
FROM profiles
"""

SHOP_VISITOR_MIX_SQL = f"""WITH {SETTLED_STEPS_SQL}
SELECT shop_id, count(*) AS visitors, count_if(is_returning) AS returning,
       count(*) - count_if(is_returning) AS new, count_if(is_active) AS active
FROM profiles GROUP BY shop_id
"""

DEVICE_BRANDS_SQL = f"""WITH {SETTLED_STEPS_SQL}
SELECT s.mac, CASE WHEN v.name IS NULL OR v.name = '' THEN 'Unknown' ELSE v.name END AS brand
FROM (SELECT DISTINCT mac FROM sightings) s LEFT JOIN vendors v ON v.prefix = s.mac[1:8]
"""

HOURLY_TRAFFIC_SQL = f"""WITH {SETTLED_STEPS_SQL},
kept AS (SELECT shop_id, mac, in_shop, CAST(ts AS DATE) AS date, hour(ts) + 1 AS hour FROM settled WHERE kept),
per_device AS (SELECT shop_id, date, hour, mac, bool_or(in_shop) AS inside FROM kept GROUP BY ALL),
counts AS (SELECT shop_id, date, hour, count(*) AS traffic, count_if(inside) AS entries FROM per_device GROUP BY ALL),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM kept),
grid AS (
  SELECT s.shop_id, CAST(d.date AS DATE) AS date, CAST(h.hour AS INTEGER) AS hour
  FROM (SELECT DISTINCT shop_id FROM kept) s, span,
       LATERAL (SELECT unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS date) d,
       LATERAL (SELECT unnest(generate_series(1, 24)) AS hour) h
)
SELECT g.shop_id, g.date, g.hour, coalesce(c.traffic, 0) AS traffic, coalesce(c.entries, 0) AS entries
FROM grid g LEFT JOIN counts c USING (shop_id, date, hour)
"""

DAILY_TRAFFIC_SQL = f"""SELECT shop_id, date, sum(traffic) AS traffic, sum(entries) AS entries
FROM ({HOURLY_TRAFFIC_SQL}) GROUP BY shop_id, date
"""
