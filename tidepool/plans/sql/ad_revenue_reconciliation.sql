WITH client AS (
  SELECT date, distinct_id AS u, coalesce(revenue, 0) AS r FROM (SELECT DISTINCT * FROM game_events WHERE mp_event_name = 'rewarded_video_revenue_from_impression_data')
),
shown AS (
  SELECT coalesce(try_strptime(date_text, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']), try_strptime(substr(date_text, 1, 10), '%Y-%m-%d'))::date AS date,
    CASE WHEN trim(user_id) <> '' THEN user_id END AS u, coalesce(try_cast(revenue_text AS double), 0) AS r
  FROM (SELECT DISTINCT * EXCLUDE (report_file) FROM ad_impressions WHERE ad_format = 'REWARD')
),
days AS (SELECT date FROM client UNION SELECT date FROM shown WHERE date IS NOT NULL),
users AS (
  SELECT date, u, count(*) FILTER (side = 'c') > 0 AS c, count(*) FILTER (side = 'n') > 0 AS n
  FROM (SELECT date, u, 'c' AS side FROM client UNION ALL SELECT date, u, 'n' FROM shown WHERE u IS NOT NULL AND date IS NOT NULL) GROUP BY 1, 2
)
SELECT d.date, c.k AS client_events, c.r AS client_revenue, n.k AS network_impressions, n.r AS network_revenue, c.r - n.r AS revenue_gap,
  (SELECT count(*) FROM users x WHERE x.date = d.date AND x.c AND x.n) AS matched_users,
  (SELECT count(*) FROM users x WHERE x.date = d.date AND x.c AND NOT x.n) AS client_only_users,
  (SELECT count(*) FROM users x WHERE x.date = d.date AND NOT x.c AND x.n) AS network_only_users
FROM days d, LATERAL (SELECT count(*) AS k, coalesce(sum(r), 0) AS r FROM client x WHERE x.date = d.date) c, LATERAL (SELECT count(*) AS k, coalesce(sum(r), 0) AS r FROM shown x WHERE x.date = d.date) n
