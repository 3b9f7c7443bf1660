with a as (select distinct_id, min(res_timestamp) t1 from game_events where mp_event_name='ftue_step_1' group by 1),
b as (select a.distinct_id, min(e.res_timestamp) t2 from a join game_events e on e.distinct_id=a.distinct_id and e.mp_event_name='ftue_step_4' and e.res_timestamp >= a.t1 group by 1),
c as (select b.distinct_id, min(e.res_timestamp) t3 from b join game_events e on e.distinct_id=b.distinct_id and e.mp_event_name='ftue_step_8' and e.res_timestamp >= b.t2 group by 1)
select a.distinct_id, make_timestamp(floor(t1)::bigint*1000) t1, (1 + (t2 is not null)::int + (t3 is not null)::int)::int steps_reached,
 coalesce(t3 is not null and t3 - t1 <= 1800000, false) completed, case when t3 is not null and t3 - t1 <= 1800000 then (t3 - t1)/1000.0 end elapsed_seconds
from a left join b using (distinct_id) left join c using (distinct_id)
