with e as (select distinct * from game_events),
os as (select date, distinct_id, mp_event_name, mp_os, count(*) n from e where mp_os is not null group by all),
top as (select date, distinct_id, mp_event_name, arg_min(mp_os, (-n, mp_os)) os from os group by all)
select e.date, e.distinct_id, e.mp_event_name, count(*) event_count, make_timestamp(floor(min(res_timestamp))::bigint*1000) first_event_time,
 make_timestamp(floor(max(res_timestamp))::bigint*1000) last_event_time, any_value(top.os) platform
from e left join top on top.date=e.date and top.distinct_id=e.distinct_id and top.mp_event_name=e.mp_event_name group by 1,2,3
