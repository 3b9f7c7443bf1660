with e as (select distinct * from game_events where mp_event_name in ('purchase_click','purchase_successful') and date >= date '2025-03-01' and distinct_id in (select distinct_id from installs)),
o as (select distinct_id, mp_event_name n, res_timestamp t, lead(mp_event_name) over w nn, lead(res_timestamp) over w nt from e
  window w as (partition by distinct_id order by res_timestamp, counter_per_session_game_side nulls first, hash(e)))
select distinct_id, count(*) violations, make_timestamp(floor(min(t))::bigint*1000) first_violation_time from o
where n='purchase_successful' and nn='purchase_successful' and nt <> t group by 1
