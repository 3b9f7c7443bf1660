with f as (select distinct_id,
 max((mp_event_name='ftue_step_1')::int) s1, max((mp_event_name='ftue_step_2')::int) s2, max((mp_event_name='ftue_step_3')::int) s3, max((mp_event_name='ftue_step_4')::int) s4,
 max((mp_event_name='ftue_step_5')::int) s5, max((mp_event_name='ftue_step_6')::int) s6, max((mp_event_name='ftue_step_7')::int) s7, max((mp_event_name='ftue_step_8')::int) s8
 from game_events group by 1),
g as (select (install_date - (dayofweek(install_date))::int) week_start, count(*) t, sum(coalesce(s1,0)) a1, sum(coalesce(s2,0)) a2, sum(coalesce(s3,0)) a3, sum(coalesce(s4,0)) a4,
  sum(coalesce(s5,0)) a5, sum(coalesce(s6,0)) a6, sum(coalesce(s7,0)) a7, sum(coalesce(s8,0)) a8 from installs left join f using (distinct_id) group by 1),
l as (select week_start, t, unnest([1,2,3,4,5,6,7,8]) step, unnest([a1,a2,a3,a4,a5,a6,a7,a8]) su, a1 fu from g)
select week_start, step::int step, t::bigint total_users, su::bigint step_users, case when fu=0 then null else 100.0*su/fu end pct from l
