WITH cube AS (SELECT *, install_date - dayofweek(install_date)::int AS week_start FROM ${cohort_cube}),
payers AS (
  SELECT u.install_date - dayofweek(u.install_date)::int AS week_start, count(DISTINCT distinct_id) AS n FROM game_events e JOIN installs u USING (distinct_id)
  WHERE u.install_date < date '2026-02-01' AND e.date >= u.install_date AND mp_event_name = 'purchase_successful' AND price_original IS DISTINCT FROM 0.01 AND currency IS DISTINCT FROM 'UAH' AND price_usd IS NOT NULL GROUP BY 1
),
weeks AS (
  SELECT week_start, horizon, sum(installs)::bigint AS installs, sum(payers)::bigint AS payers, sum(retained)::bigint AS retained, sum(retained_payers)::bigint AS retained_payers,
    (date '2026-02-01' - max(install_date))::int AS diff_from_today FROM cube GROUP BY 1, 2
)
SELECT week_start, horizon, installs, payers, retained, retained_payers, coalesce(n, 0) AS lifetime_payers, diff_from_today,
  CASE WHEN diff_from_today >= horizon THEN 100.0 * payers / nullif(installs, 0) END AS payer_pct,
  CASE WHEN diff_from_today >= horizon THEN 100.0 * retained / nullif(installs, 0) END AS retention_pct,
  CASE WHEN diff_from_today >= horizon THEN 100.0 * retained_payers / nullif(n, 0) END AS payer_retention_pct
FROM weeks LEFT JOIN payers USING (week_start)
