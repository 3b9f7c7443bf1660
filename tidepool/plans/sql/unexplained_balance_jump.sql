with e as (select distinct * from game_events where date >= date '2025-03-01' and distinct_id in (select distinct_id from installs)),
o as (select *, hash(e) h, row_number() over (partition by distinct_id order by res_timestamp, counter_per_session_game_side nulls first, hash(e)) rn from e),
n as (select *, coalesce(lag(mp_event_name) over w like '%reward%', false) or coalesce(mp_event_name like '%reward%', false)
   or coalesce(lead(mp_event_name) over w like '%reward%', false) or coalesce(lead(mp_event_name, 2) over w like '%reward%', false) rw from o window w as (partition by distinct_id order by rn)),
b as (select *, lag(rn) over w2 prn, lag(credit_balance) over w2 pc, lag(metapoint_balance) over w2 pm from n where credit_balance is not null or metapoint_balance is not null window w2 as (partition by distinct_id order by rn)),
j as (select distinct_id, credit_balance - coalesce(pc,0) uc, metapoint_balance - coalesce(pm,0) um from b where prn is not null and not rw and (credit_balance - coalesce(pc,0) > 40000 or metapoint_balance - coalesce(pm,0) > 100000))
select distinct_id, count(*) jumps, max(uc) max_credit_jump, max(um) max_meta_jump from j group by 1
