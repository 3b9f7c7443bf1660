with f as (select distinct_id,
 max((mp_event_name='ftue_step_1')::int) s1, max((mp_event_name='ftue_step_2')::int) s2, max((mp_event_name='ftue_step_3')::int) s3, max((mp_event_name='ftue_step_4')::int) s4,
 max((mp_event_name='ftue_step_5')::int) s5, max((mp_event_name='ftue_step_6')::int) s6, max((mp_event_name='ftue_step_7')::int) s7, max((mp_event_name='ftue_step_8')::int) s8
 from game_events group by 1),
u as (select i.platform, coalesce(s1,0) s1, coalesce(s2,0) s2, coalesce(s3,0) s3, coalesce(s4,0) s4, coalesce(s5,0) s5, coalesce(s6,0) s6, coalesce(s7,0) s7, coalesce(s8,0) s8
  from installs i left join f using (distinct_id) where i.install_date < date '2026-02-01'),
g as (select platform, count(*) t, sum(s1) a1, sum(s2) a2, sum(s3) a3, sum(s4) a4, sum(s5) a5, sum(s6) a6, sum(s7) a7, sum(s8) a8 from u group by 1
  union all select 'Total', count(*), sum(s1), sum(s2), sum(s3), sum(s4), sum(s5), sum(s6), sum(s7), sum(s8) from u),
l as (select platform, t, unnest([1,2,3,4,5,6,7,8]) step, unnest([a1,a2,a3,a4,a5,a6,a7,a8]) su, unnest([null,a1,a2,a3,a4,a5,a6,a7]) pu, a1 fu from g)
select platform, step::int step, t::bigint total_users, su::bigint step_users, case when fu=0 then null else 100.0*su/fu end pct_of_first, case when pu=0 then null else 100.0*su/pu end ratio_to_previous from l
