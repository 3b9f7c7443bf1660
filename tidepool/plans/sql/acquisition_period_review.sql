WITH periods(period, first, last) AS (VALUES ('last_month', date '2026-01-01', date '2026-01-31'), ('last_weeks', date '2025-11-23', date '2026-01-31'), ('named_month', date '2025-09-01', date '2025-09-30')),
cube AS (SELECT * FROM ${cohort_cube} WHERE horizon = 7),
amounts AS (
  SELECT u.install_date, u.mediasource, CASE WHEN mp_event_name = 'purchase_successful' AND price_original IS DISTINCT FROM 0.01 AND currency IS DISTINCT FROM 'UAH' THEN price_usd
    WHEN mp_event_name = 'rewarded_video_revenue_from_impression_data' THEN revenue END AS amount
  FROM (SELECT DISTINCT * FROM game_events) e JOIN installs u USING (distinct_id) WHERE e.date >= u.install_date
),
found AS (SELECT period, first, last, mediasource, sum(installs)::bigint AS installs, sum(cost) AS cost, sum(revenue) AS revenue, sum(retained) AS retained FROM cube JOIN periods ON install_date BETWEEN first AND last GROUP BY ALL)
SELECT period, mediasource, installs, cost, revenue / nullif(cost, 0) AS roas_d7,
  coalesce((SELECT sum(amount) FROM amounts a WHERE a.install_date BETWEEN found.first AND found.last AND a.mediasource IS NOT DISTINCT FROM found.mediasource), 0) / nullif(cost, 0) AS roas_lifetime,
  100.0 * retained / nullif(installs, 0) AS retention_d7_pct
FROM found
