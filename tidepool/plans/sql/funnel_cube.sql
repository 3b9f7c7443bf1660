with f as (select distinct_id,
 max((mp_event_name='ftue_step_1')::int) s1, max((mp_event_name='ftue_step_2')::int) s2, max((mp_event_name='ftue_step_3')::int) s3, max((mp_event_name='ftue_step_4')::int) s4,
 max((mp_event_name='ftue_step_5')::int) s5, max((mp_event_name='ftue_step_6')::int) s6, max((mp_event_name='ftue_step_7')::int) s7, max((mp_event_name='ftue_step_8')::int) s8
 from game_events group by 1)
select install_date, platform, mediasource, country, install_version, count(*) total_users,
 sum(coalesce(s1,0))::bigint step_1_users, sum(coalesce(s2,0))::bigint step_2_users, sum(coalesce(s3,0))::bigint step_3_users, sum(coalesce(s4,0))::bigint step_4_users,
 sum(coalesce(s5,0))::bigint step_5_users, sum(coalesce(s6,0))::bigint step_6_users, sum(coalesce(s7,0))::bigint step_7_users, sum(coalesce(s8,0))::bigint step_8_users
from installs left join f using (distinct_id) group by all
