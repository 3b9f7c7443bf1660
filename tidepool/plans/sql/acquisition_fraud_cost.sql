WITH people AS (
  SELECT mediasource, campaign_name, platform, count(*) AS installs, count(*) FILTER (distinct_id IN (SELECT distinct_id FROM ${fraud_scorecard})) AS suspects,
    count(*) FILTER (distinct_id IN (SELECT distinct_id FROM ${block_list})) AS listed
  FROM installs WHERE install_date < date '2026-02-01' GROUP BY ALL
),
spend AS (SELECT mediasource, campaign_name, platform, coalesce(sum(cost), 0) AS cost FROM (SELECT DISTINCT * FROM campaign_spend WHERE date < date '2026-02-01') GROUP BY ALL),
groups AS (
  SELECT mediasource, campaign_name, platform, sum(installs) AS installs, sum(suspects) AS suspects, sum(listed) AS listed, sum(cost) AS cost
  FROM (SELECT *, 0 AS cost FROM people UNION ALL SELECT mediasource, campaign_name, platform, 0, 0, 0, cost FROM spend) GROUP BY ALL
)
SELECT mediasource, campaign_name, platform, installs::bigint AS installs, suspects::bigint AS suspects, listed::bigint AS listed, 100.0 * suspects / nullif(installs, 0) AS suspect_pct, cost, cost * suspects / nullif(installs, 0) AS suspect_cost FROM groups
