with e as (select distinct * from game_events)
select date,
 coalesce(sum(case when mp_event_name='purchase_successful' and price_original is distinct from 0.01 then coalesce(price_usd,0) end),0) purchase_revenue,
 coalesce(sum(case when mp_event_name='rewarded_video_revenue_from_impression_data' then revenue end),0) ad_revenue,
 purchase_revenue + ad_revenue total_revenue, count(distinct distinct_id) dau, round(((purchase_revenue + ad_revenue)/count(distinct distinct_id))::decimal(38,12), 4)::double arpdau
from e group by date
