with d as (select distinct_id, make_timestamp(floor(res_timestamp)::bigint*1000)::date d,
  count(*) filter (where mp_event_name='rewards_harvest_collect' and coalesce(is_turbo_tip_jar,0) <> 1) - count(*) filter (where mp_event_name='scapes_tasks_new_chapter') excess
 from (select distinct * from game_events) e where date >= date '2025-03-01' and distinct_id in (select distinct_id from installs) group by all)
select distinct_id, max(d) last_day, max(excess)::bigint max_excess, count(*) qualifying_days from d where excess >= 22 group by 1 having count(*) > 2
