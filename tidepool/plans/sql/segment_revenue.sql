with e as (select distinct * from game_events where distinct_id is not null),
el as (select distinct_id, res_timestamp t, unnest(from_json(active_segments, '["JSON"]')) x from e
 where mp_event_name = 'config_loaded' and json_valid(active_segments) and json_type(active_segments) = 'ARRAY'),
p as (select distinct distinct_id, t, x->>'$.config_type' config_type, x->>'$.config_segment' config_segment from el
 where json_type(x, '$.config_type') = 'VARCHAR' and json_type(x, '$.config_segment') = 'VARCHAR'),
l as (select distinct distinct_id, res_timestamp t from e where mp_event_name = 'config_loaded' and json_valid(active_segments) and json_type(active_segments) = 'ARRAY' and res_timestamp is not null),
m as (select distinct_id, res_timestamp, mp_event_name = 'purchase_successful' paid, coalesce(case when mp_event_name = 'purchase_successful' then price_usd else revenue end, 0) v from e
 where mp_event_name = 'rewarded_video_revenue_from_impression_data' or (mp_event_name = 'purchase_successful' and price_original is distinct from 0.01)),
a as (select m.*, l.t from m asof join l on m.distinct_id = l.distinct_id and m.res_timestamp > l.t),
r as (select config_type, config_segment, count(distinct a.distinct_id) filter (where paid) payers, sum(v) revenue from a join p using (distinct_id, t) group by all)
select u.config_type, u.config_segment, u.users, coalesce(payers, 0) payers, coalesce(revenue, 0)::double revenue
from (select config_type, config_segment, count(distinct distinct_id) users from p group by all) u left join r using (config_type, config_segment)
