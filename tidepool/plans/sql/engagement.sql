with e as (select distinct * from game_events),
ud as (select distinct_id, date, count(*) n, count(*) filter (where mp_event_name='session_start') s, (max(res_timestamp)-min(res_timestamp))/60000.0 span from e group by all)
select date, count(*) active_users, sum(s)::bigint sessions, sum(n)/count(*) events_per_user, avg(span) filter (where span > 0) avg_span_minutes,
 count(*) filter (where n > 100) power_users from ud group by date
