with e as (select distinct * from game_events),
v as (select distinct_id, count(*) n, coalesce(sum(price_usd) filter (where mp_event_name='purchase_successful' and price_original is distinct from 0.01),0)
   + coalesce(sum(revenue) filter (where mp_event_name='rewarded_video_revenue_from_impression_data'),0) val,
   bool_or(date >= date '2026-01-25' and date < date '2026-02-01') a from e group by 1)
select country, count(*) users, coalesce(sum(n),0)::bigint events, count(*) filter (where a) active_7d, avg(coalesce(val,0)) avg_value
from installs left join v using (distinct_id) group by country order by users desc, country asc nulls last limit 20
