WITH entries AS (SELECT DISTINCT page_id, date_start, date_end FROM ${liveops_calendar_import} WHERE date_end >= date_start),
rows AS (
  SELECT distinct_id, date, mp_event_name = 'purchase_successful' AND price_original IS DISTINCT FROM 0.01 AS paid,
    CASE WHEN mp_event_name = 'purchase_successful' AND price_original IS DISTINCT FROM 0.01 THEN price_usd WHEN mp_event_name = 'rewarded_video_revenue_from_impression_data' THEN revenue END AS amount
  FROM (SELECT DISTINCT * FROM game_events)
),
found AS (
  SELECT e.*, (SELECT {'u': count(DISTINCT distinct_id), 'p': count(DISTINCT distinct_id) FILTER (paid), 'r': coalesce(sum(amount), 0)} FROM rows WHERE date BETWEEN date_start AND date_end) AS d,
    (SELECT {'u': count(DISTINCT distinct_id), 'p': count(DISTINCT distinct_id) FILTER (paid), 'r': coalesce(sum(amount), 0)} FROM rows
      WHERE date BETWEEN date_start - (date_end - date_start + 1)::int AND date_start - 1) AS b
  FROM entries e
)
SELECT page_id, date_start, date_end, coalesce(d.u, 0) AS active_users, coalesce(d.p, 0) AS payers, coalesce(d.r, 0) AS revenue,
  coalesce(b.u, 0) AS before_active_users, coalesce(b.p, 0) AS before_payers, coalesce(b.r, 0) AS before_revenue, coalesce(d.r, 0) / nullif(coalesce(b.r, 0), 0) - 1 AS revenue_change
FROM found
