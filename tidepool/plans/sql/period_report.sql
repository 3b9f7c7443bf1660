with s as (select mediasource, sum(coalesce(cost,0)) cost from (select distinct * from campaign_spend) where date between date '2026-01-01' and date '2026-01-31' group by 1),
i as (select mediasource, count(*) installs from installs where install_date between date '2026-01-01' and date '2026-01-31' group by 1)
select coalesce(s.mediasource, i.mediasource) mediasource, coalesce(cost,0) cost, coalesce(installs,0)::bigint installs,
  case when coalesce(installs,0)=0 then null else coalesce(cost,0)/installs end cpi
from s full join i on s.mediasource is not distinct from i.mediasource
