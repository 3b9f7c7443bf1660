with e as (select distinct * from game_events),
o as (select *, (res_timestamp, coalesce(counter_per_session_game_side, -4611686018427387904)) k from e),
p as (select distinct_id,
  arg_min(mp_country_code, k) filter (where mp_country_code is not null) fc, arg_max(mp_country_code, k) filter (where mp_country_code is not null) lc,
  arg_min(device_id, k) filter (where device_id is not null) fd, arg_max(device_id, k) filter (where device_id is not null) ld,
  max(res_timestamp) lt,
  sum(case when mp_event_name='purchase_successful' and price_original is distinct from 0.01 then coalesce(price_usd,0)
           when mp_event_name='rewarded_video_revenue_from_impression_data' then coalesce(revenue,0) else 0 end) ltv,
  count(*) filter (where mp_event_name='purchase_successful') np, min(res_timestamp) filter (where mp_event_name='purchase_successful') fp,
  arg_max(chapter, k) filter (where chapter is not null) lch
 from o group by 1)
select i.distinct_id, i.install_date, i.mediasource, i.platform, coalesce(fc, i.country) first_country, coalesce(lc, i.country) last_country,
 coalesce(fd, i.device_id) first_device_id, coalesce(ld, i.device_id) last_device_id, make_timestamp(floor(lt)::bigint*1000) last_event_time,
 coalesce(ltv,0) ltv_revenue, coalesce(np,0)::bigint purchases, make_timestamp(floor(fp)::bigint*1000) first_purchase_time, round(lch)::bigint last_chapter,
 (exists (select 1 from e where e.distinct_id=i.distinct_id and e.date = i.install_date + 1))::int d1_retention,
 (exists (select 1 from e where e.distinct_id=i.distinct_id and e.date = i.install_date + 7))::int d7_retention,
 (exists (select 1 from e where e.distinct_id=i.distinct_id and e.date = i.install_date + 30))::int d30_retention
from installs i left join p using (distinct_id)
