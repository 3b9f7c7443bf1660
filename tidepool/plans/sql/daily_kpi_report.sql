WITH temporary AS (
  SELECT p.distinct_id FROM game_events p JOIN game_events r ON r.device_id = p.device_id AND r.res_timestamp BETWEEN p.res_timestamp AND p.res_timestamp + 120000
  WHERE p.mp_event_name = 'impression_privacy' AND p.mp_os = 'Android' AND r.mp_event_name = 'impression_restore_user_state_by_device_id'
),
suspects AS (SELECT distinct_id FROM ${fraud_scorecard}),
listed AS (SELECT distinct_id FROM ${block_list}),
people AS (
  SELECT distinct_id, install_date, distinct_id IN (SELECT distinct_id FROM suspects) AS suspect, distinct_id IN (SELECT distinct_id FROM listed) AS listed
  FROM installs WHERE country NOT IN ('UA', 'IL', 'AM') AND distinct_id NOT IN (SELECT distinct_id FROM temporary)
),
rows AS (SELECT * FROM (SELECT DISTINCT * FROM game_events WHERE date < date '2026-02-01') JOIN people USING (distinct_id)),
days AS (SELECT date FROM rows UNION SELECT install_date FROM people WHERE install_date < date '2026-02-01'),
active AS (
  SELECT date, count(DISTINCT distinct_id) FILTER (NOT suspect) AS dau, count(DISTINCT distinct_id) FILTER (NOT listed) AS n,
    sum(price_usd) FILTER (NOT listed AND mp_event_name = 'purchase_successful' AND price_original IS DISTINCT FROM 0.01 AND currency IS DISTINCT FROM 'UAH') AS p,
    sum(revenue) FILTER (NOT listed AND mp_event_name = 'rewarded_video_revenue_from_impression_data') AS a
  FROM rows GROUP BY 1
)
SELECT date, coalesce(dau, 0) AS dau, (SELECT count(*) FROM people WHERE install_date = days.date AND NOT suspect) AS installs, coalesce(p, 0) AS purchase_revenue, coalesce(a, 0) AS ad_revenue,
  round((coalesce(p, 0) + coalesce(a, 0)) / nullif(n, 0), 4) AS arpdau
FROM days LEFT JOIN active USING (date)
