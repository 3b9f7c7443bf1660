with e as (select distinct * from game_events),
v as (select distinct_id,
  coalesce(sum(case when mp_event_name='purchase_successful' and price_original is distinct from 0.01 then price_usd end),0) pv,
  coalesce(sum(case when mp_event_name='rewarded_video_revenue_from_impression_data' then revenue end),0) av,
  bool_or(mp_event_name='purchase_successful' and price_original is distinct from 0.01) payer from e group by 1)
select date_trunc('month', install_date)::date signup_month, count(*) users, count(*) filter (where payer) payers,
 sum(coalesce(pv,0)+coalesce(av,0)) total_revenue, sum(coalesce(pv,0)+coalesce(av,0))/count(*) arpu,
 case when count(*) filter (where payer)=0 then null else sum(pv) filter (where payer)/count(*) filter (where payer) end arppu
from installs left join v using (distinct_id) group by 1
