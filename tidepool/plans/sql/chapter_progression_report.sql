WITH rows AS (
  SELECT e.*, install_time, CASE WHEN NOT isnan(chapter) AND chapter BETWEEN 1 AND 118 THEN floor(chapter)::int END AS c
  FROM (SELECT DISTINCT * FROM game_events WHERE date < date '2026-02-01') e JOIN (SELECT distinct_id, install_time FROM installs) USING (distinct_id)
),
people AS (SELECT distinct_id, max(c) AS highest, max(date) AS last_date FROM rows GROUP BY 1),
reached AS (
  SELECT k.c, r.distinct_id, (min(r.res_timestamp) - epoch_us(any_value(install_time)) / 1000.0) / 86400000.0 AS days
  FROM range(1, 119) k(c) JOIN rows r ON r.c >= k.c GROUP BY 1, 2
)
SELECT c::int AS chapter, count(*) AS users_reached, median(days) AS median_days, count(*) FILTER (highest = c AND last_date < date '2026-02-01' - 45) AS users_stopped,
  100.0 * count(*) FILTER (highest = c AND last_date < date '2026-02-01' - 45) / count(*) AS stopped_pct,
  coalesce((SELECT sum(price_usd) FROM rows x WHERE x.c = reached.c AND mp_event_name = 'purchase_successful' AND price_original IS DISTINCT FROM 0.01), 0) AS revenue
FROM reached JOIN people USING (distinct_id) GROUP BY c
