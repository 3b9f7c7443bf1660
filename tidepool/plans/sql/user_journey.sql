with u as (select distinct_id from game_events group by 1 order by count(*) desc, distinct_id limit 1),
d as (select max(date) d from game_events where distinct_id = (select distinct_id from u))
select res_timestamp, counter_per_session_game_side, mp_event_name, chapter, credit_balance from game_events
where distinct_id = (select distinct_id from u) and date = (select d from d)
