WITH users AS (SELECT DISTINCT distinct_id AS u FROM deletion_ledger),
orders AS (SELECT DISTINCT google_order_number AS o, distinct_id AS u FROM game_events WHERE google_order_number IS NOT NULL AND distinct_id IN (SELECT u FROM users)),
lines AS (SELECT CASE WHEN json_valid(line) THEN json_extract_string(line, '$.properties.distinct_id') END AS u FROM raw_exports),
counted AS (
  SELECT 'game_events' AS table_name, count(*) AS n, count(*) FILTER (distinct_id IN (SELECT u FROM users)) AS e, count(DISTINCT distinct_id) FILTER (distinct_id IN (SELECT u FROM users)) AS w FROM game_events
  UNION ALL SELECT 'installs', count(*), count(*) FILTER (distinct_id IN (SELECT u FROM users)), count(DISTINCT distinct_id) FILTER (distinct_id IN (SELECT u FROM users)) FROM installs
  UNION ALL SELECT 'ad_impressions', count(*), count(*) FILTER (user_id IN (SELECT u FROM users)), count(DISTINCT user_id) FILTER (user_id IN (SELECT u FROM users)) FROM ad_impressions
  UNION ALL SELECT 'raw_exports', count(*), count(*) FILTER (u IN (SELECT u FROM users)), count(DISTINCT u) FILTER (u IN (SELECT u FROM users)) FROM lines
  UNION ALL SELECT 'store_orders', count(*), count(*) FILTER (order_number IN (SELECT o FROM orders)), (SELECT count(DISTINCT u) FROM orders WHERE o IN (SELECT order_number FROM store_orders)) FROM store_orders
)
SELECT table_name, n AS rows_before, e AS rows_erased, n - e AS rows_after, w AS users_erased FROM counted
