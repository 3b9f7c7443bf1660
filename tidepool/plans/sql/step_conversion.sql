with f as (select distinct_id, list_distinct(list(mp_event_name)) n from game_events where mp_event_name like 'ftue_step_%' group by 1),
steps as (select unnest(range(1,9)) step),
c as (select step, count(*) filter (where (select bool_and(list_contains(n, 'ftue_step_' || i)) from range(1, step+1) t(i))) users from steps cross join f group by step)
select step::int step, users::bigint users, case when step=1 then null else 100.0*users/nullif(lag(users) over (order by step),0) end conversion_pct from c
