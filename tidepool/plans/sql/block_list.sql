with d1 as (select distinct distinct_id from (with e as (select distinct * from game_events where date >= date '2025-03-01'),
u as (select distinct_id, install_date, epoch_ms(install_date::timestamp) s from installs),
q as (select u.distinct_id, max(round(e.chapter))::bigint max_chapter, min(e.res_timestamp) t
  from e join u using (distinct_id) where e.mp_event_name='scapes_tasks_new_chapter' and round(e.chapter) >= 20 and e.res_timestamp <= u.s + 86400000 group by 1)
select q.distinct_id, max_chapter, make_timestamp(floor(t)::bigint*1000) chapter_20_time, (floor(t) - u.s)/3600000.0 hours_taken
from q join u using (distinct_id)
where not exists (select 1 from e where e.distinct_id=q.distinct_id and e.mp_event_name='purchase_successful' and e.res_timestamp between u.s and u.s + 86400000))),
d2 as (select distinct distinct_id from (with d as (select distinct_id, make_timestamp(floor(res_timestamp)::bigint*1000)::date d,
  count(*) filter (where mp_event_name='rewards_harvest_collect' and coalesce(is_turbo_tip_jar,0) <> 1) - count(*) filter (where mp_event_name='scapes_tasks_new_chapter') excess
 from (select distinct * from game_events) e where date >= date '2025-03-01' and distinct_id in (select distinct_id from installs) group by all)
select distinct_id, max(d) last_day, max(excess)::bigint max_excess, count(*) qualifying_days from d where excess >= 22 group by 1 having count(*) > 2)),
d3 as (select distinct distinct_id from (select distinct_id, count(*) penny_count from (select distinct * from game_events) e
where mp_event_name='purchase_successful' and date >= date '2025-03-01' and price_original = 0.01 and distinct_id in (select distinct_id from installs) group by 1)),
d4 as (select distinct distinct_id from (with e as (select distinct_id, res_timestamp, hash(e) h from (select distinct * from game_events) e
   where mp_event_name='purchase_successful' and mp_os='Apple' and date >= date '2025-03-01' and distinct_id in (select distinct_id from installs)),
p as (select distinct_id, res_timestamp t, lead(res_timestamp) over (partition by distinct_id order by res_timestamp, h) nt from e),
q as (select *, floor((nt - t)/1000)::bigint gap from p where nt is not null and floor((nt - t)/1000) between 1 and 7),
times as (select distinct_id, strftime(make_timestamp(floor(t)::bigint*1000), '%Y-%m-%d %H:%M:%S') s from q union select distinct_id, strftime(make_timestamp(floor(nt)::bigint*1000), '%Y-%m-%d %H:%M:%S') from q)
select distinct_id, count(*) rapid_pairs, min(gap) min_gap, max(gap) max_gap, (select string_agg(s, ', ' order by s) from times where times.distinct_id=q.distinct_id) purchase_times from q group by 1)),
d5 as (select distinct distinct_id from (with e as (select distinct * from game_events where mp_event_name in ('purchase_click','purchase_successful') and date >= date '2025-03-01' and distinct_id in (select distinct_id from installs)),
o as (select distinct_id, mp_event_name n, res_timestamp t, lead(mp_event_name) over w nn, lead(res_timestamp) over w nt from e
  window w as (partition by distinct_id order by res_timestamp, counter_per_session_game_side nulls first, hash(e)))
select distinct_id, count(*) violations, make_timestamp(floor(min(t))::bigint*1000) first_violation_time from o
where n='purchase_successful' and nn='purchase_successful' and nt <> t group by 1)),
d6 as (select distinct distinct_id from (select distinct_id, count(*) high_events, make_timestamp(floor(min(res_timestamp))::bigint*1000) first_time, max(credit_balance) peak_credits, max(metapoint_balance) peak_metapoints
from (select distinct * from game_events) e where date >= date '2025-03-01' and (credit_balance > 245000 or metapoint_balance > 850000)
and distinct_id in (select distinct_id from installs) group by 1)),
d7 as (select distinct distinct_id from (select distinct_id, count(*) negative_events, make_timestamp(floor(min(res_timestamp))::bigint*1000) first_time,
 min(case when credit_balance is null then metapoint_balance when metapoint_balance is null then credit_balance else least(credit_balance, metapoint_balance) end) lowest_value
from (select distinct * from game_events) e where date >= date '2025-03-01' and (credit_balance < 0 or metapoint_balance < 0)
and distinct_id in (select distinct_id from installs) group by 1)),
d8 as (select distinct distinct_id from (with e as (select distinct * from game_events where date >= date '2025-03-01' and distinct_id in (select distinct_id from installs)),
o as (select *, hash(e) h, row_number() over (partition by distinct_id order by res_timestamp, counter_per_session_game_side nulls first, hash(e)) rn from e),
n as (select *, coalesce(lag(mp_event_name) over w like '%reward%', false) or coalesce(mp_event_name like '%reward%', false)
   or coalesce(lead(mp_event_name) over w like '%reward%', false) or coalesce(lead(mp_event_name, 2) over w like '%reward%', false) rw from o window w as (partition by distinct_id order by rn)),
b as (select *, lag(rn) over w2 prn, lag(credit_balance) over w2 pc, lag(metapoint_balance) over w2 pm from n where credit_balance is not null or metapoint_balance is not null window w2 as (partition by distinct_id order by rn)),
j as (select distinct_id, credit_balance - coalesce(pc,0) uc, metapoint_balance - coalesce(pm,0) um from b where prn is not null and not rw and (credit_balance - coalesce(pc,0) > 40000 or metapoint_balance - coalesce(pm,0) > 100000))
select distinct_id, count(*) jumps, max(uc) max_credit_jump, max(um) max_meta_jump from j group by 1)),
d9 as (select distinct distinct_id from (with e as (select * from game_events where date >= date '2025-03-01' and mp_country_code is not null and mp_country_code not in ('UA','IL') and distinct_id in (select distinct_id from installs))
select distinct_id, 1::bigint abandonment from e group by 1
having bool_or(mp_event_name='impression_privacy') and not bool_or(mp_event_name='click_privacy_popup_agree'))),
d10 as (select distinct distinct_id from (with d as (select distinct_id, date, count(*) filter (where mp_event_name='scapes_tasks_new_chapter') chapters,
  -sum(delta_credits) filter (where mp_event_name='generation') spent,
  count(*) filter (where mp_event_name='generation' and delta_credits is not null) g
 from (select distinct * from game_events) e where date >= date '2025-03-01' and distinct_id in (select distinct_id from installs) group by all)
select distinct_id, count(*) cheap_days, min(spent/chapters) min_credits_per_chapter from d where chapters > 5 and g > 0 and spent/chapters <= 500 group by 1)),
d11 as (select distinct distinct_id from (with o as (select distinct distinct_id, google_order_number from game_events where mp_event_name='purchase_successful' and mp_os='Android' and date >= date '2025-05-15'
   and google_order_number is not null and distinct_id in (select distinct_id from installs)),
r as (select distinct order_number from store_orders where financial_status='Refund' and order_charged_date >= date '2025-06-01'),
g as (select distinct_id, count(*) orders, count(r.order_number) refunded_orders from o left join r on r.order_number=o.google_order_number group by 1)
select distinct_id, orders, refunded_orders, refunded_orders/orders refund_share from g where orders > 5 and refunded_orders/orders > 0.25)),
d12 as (select distinct distinct_id from (with e as (select distinct * from game_events where chapter is not null and distinct_id in (select distinct_id from installs)),
r as (select distinct_id, date, round(chapter) ch,
  arg_min(credit_balance, (res_timestamp, coalesce(counter_per_session_game_side, -4611686018427387904))) filter (where credit_balance is not null) fb,
  arg_max(credit_balance, (res_timestamp, coalesce(counter_per_session_game_side, -4611686018427387904))) filter (where credit_balance is not null) lb,
  sum(case when mp_event_name='purchase_successful' then coalesce(price_usd,0) when mp_event_name='rewarded_video_revenue_from_impression_data' then coalesce(revenue,0) else 0 end) rev
 from e group by all)
select distinct_id, count(*) candidate_rows, max(fb) max_first_balance from r where ch between 1 and 3 and (fb > 4990 or lb > 4950) group by 1 having sum(rev) = 0)),
d13 as (select distinct distinct_id from (select distinct_id, count(*) chapter1_purchases from (select distinct * from game_events) e
where mp_event_name='purchase_successful' and round(chapter) = 1 and distinct_id in (select distinct_id from installs where install_date >= date '2025-03-01')
group by 1 having count(*) > 1)),
d14 as (select distinct distinct_id from (with e as (select *, case when payment_platform='stash' then 'stash' when payment_platform='googleplay' or (payment_platform is null and mp_os='Android') then 'googleplay'
   when payment_platform='apple' or (payment_platform is null and mp_os='Apple') then 'apple' end plat from game_events
   where mp_event_name='purchase_successful' and date >= date '2025-05-15' and mp_country_code not in ('UA','IL') and currency <> 'UAH'
   and distinct_id in (select distinct_id from installs)),
t as (select distinct_id, plat, case plat when 'stash' then checkout_id when 'googleplay' then google_order_number when 'apple' then purchase_id end tid, res_timestamp from e),
p as (select distinct_id, tid, plat, count(distinct res_timestamp) uses, min(res_timestamp) t0, max(res_timestamp) t1 from t where tid is not null group by all having count(distinct res_timestamp) > 1)
select distinct_id, count(distinct tid) duplicate_ids, max(uses) max_reuse, make_timestamp(floor(min(t0))::bigint*1000) earliest_time,
 make_timestamp(floor(max(t1))::bigint*1000) latest_time, string_agg(distinct plat, ', ' order by plat) platforms from p group by 1)),
d15 as (select distinct distinct_id from (select distinct_id, count(*) penny_count, make_timestamp(floor(max(res_timestamp))::bigint*1000) last_time from (select distinct * from game_events) e
where mp_event_name='purchase_successful' and date >= date '2025-03-01' and price_original = 0.01 and distinct_id in (select distinct_id from installs) group by 1 having count(*) >= 2)),
u as (select distinct_id from d1 union select distinct_id from d2 union select distinct_id from d3 union select distinct_id from d4 union select distinct_id from d5 union select distinct_id from d6 union select distinct_id from d7 union select distinct_id from d8 union select distinct_id from d9 union select distinct_id from d10 union select distinct_id from d11 union select distinct_id from d12 union select distinct_id from d13 union select distinct_id from d14 union select distinct_id from d15),
flagged as (select distinct_id,
(distinct_id in (select distinct_id from d1))::int f1,
(distinct_id in (select distinct_id from d2))::int f2,
(distinct_id in (select distinct_id from d3))::int f3,
(distinct_id in (select distinct_id from d4))::int f4,
(distinct_id in (select distinct_id from d5))::int f5,
(distinct_id in (select distinct_id from d6))::int f6,
(distinct_id in (select distinct_id from d7))::int f7,
(distinct_id in (select distinct_id from d8))::int f8,
(distinct_id in (select distinct_id from d9))::int f9,
(distinct_id in (select distinct_id from d10))::int f10,
(distinct_id in (select distinct_id from d11))::int f11,
(distinct_id in (select distinct_id from d12))::int f12,
(distinct_id in (select distinct_id from d13))::int f13,
(distinct_id in (select distinct_id from d14))::int f14,
(distinct_id in (select distinct_id from d15))::int f15
from u),
card as (select *, (f1+f2+f3+f4+f5+f6+f7+f8+f9+f10+f11+f12+f13+f14+f15)::int total_fraud_flags from flagged where greatest(f1,f2,f3,f4,f5,f6,f7,f8,f9,f11,f12,f13,f14,f15) = 1),
s as (select card.*, i.platform, i.install_date from card join installs i using (distinct_id) where i.platform in ('Apple','Android')),
fc as (select distinct_id, arg_min(mp_country_code, res_timestamp) country from game_events where mp_country_code is not null and mp_country_code not in ('UA','IL') group by 1),
lp as (select distinct_id, max(date) last_paid from game_events where mp_event_name='purchase_successful' and price_original is distinct from 0.01 group by 1),
b as (select s.*, fc.country, lp.last_paid, case when platform='Apple' then date '2025-08-13' else date '2025-04-17' end cut from s left join fc using (distinct_id) left join lp using (distinct_id)),
blocked as (select * from b where case when install_date >= cut or coalesce(last_paid >= cut, false) then f14=1 or f15=1
   when platform='Apple' then greatest(f1,f2,f3,f4,f5,f6,f7,f8,f9,f11,f12,f13,f14,f15)=1
   else greatest(f1,f2,f6,f7,f8,f9,f11,f12,f13,f14,f15)=1 end)
select distinct_id, platform, country, install_date, total_fraud_flags from blocked
