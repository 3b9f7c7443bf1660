with e as (select distinct_id, res_timestamp, hash(e) h from (select distinct * from game_events) e
   where mp_event_name='purchase_successful' and mp_os='Apple' and date >= date '2025-03-01' and distinct_id in (select distinct_id from installs)),
p as (select distinct_id, res_timestamp t, lead(res_timestamp) over (partition by distinct_id order by res_timestamp, h) nt from e),
q as (select *, floor((nt - t)/1000)::bigint gap from p where nt is not null and floor((nt - t)/1000) between 1 and 7),
times as (select distinct_id, strftime(make_timestamp(floor(t)::bigint*1000), '%Y-%m-%d %H:%M:%S') s from q union select distinct_id, strftime(make_timestamp(floor(nt)::bigint*1000), '%Y-%m-%d %H:%M:%S') from q)
select distinct_id, count(*) rapid_pairs, min(gap) min_gap, max(gap) max_gap, (select string_agg(s, ', ' order by s) from times where times.distinct_id=q.distinct_id) purchase_times from q group by 1
