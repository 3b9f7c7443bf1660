select mediasource, sum(coalesce(cost,0)) mtd_cost, count(distinct date) active_days,
  round(sum(coalesce(cost,0)) / count(distinct date) * 31, 2) projected_cost
from (select distinct * from campaign_spend) where date >= date '2026-01-01' and date < date '2026-01-20' group by mediasource
