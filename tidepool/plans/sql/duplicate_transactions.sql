with e as (select *, case when payment_platform='stash' then 'stash' when payment_platform='googleplay' or (payment_platform is null and mp_os='Android') then 'googleplay'
   when payment_platform='apple' or (payment_platform is null and mp_os='Apple') then 'apple' end plat from game_events
   where mp_event_name='purchase_successful' and date >= date '2025-05-15' and mp_country_code not in ('UA','IL') and currency <> 'UAH'
   and distinct_id in (select distinct_id from installs)),
t as (select distinct_id, plat, case plat when 'stash' then checkout_id when 'googleplay' then google_order_number when 'apple' then purchase_id end tid, res_timestamp from e),
p as (select distinct_id, tid, plat, count(distinct res_timestamp) uses, min(res_timestamp) t0, max(res_timestamp) t1 from t where tid is not null group by all having count(distinct res_timestamp) > 1)
select distinct_id, count(distinct tid) duplicate_ids, max(uses) max_reuse, make_timestamp(floor(min(t0))::bigint*1000) earliest_time,
 make_timestamp(floor(max(t1))::bigint*1000) latest_time, string_agg(distinct plat, ', ' order by plat) platforms from p group by 1
