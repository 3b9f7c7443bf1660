with r as (select rule_id, trim(name) name, coalesce(try_cast(nullif(trim(alert_threshold),'') as double), case when trim(coalesce(alert_threshold,''))='' then 5 end) thr,
   coalesce(case when regexp_full_match(trim(coalesce(time_window_minutes,'')), '-?[0-9]+') then trim(time_window_minutes)::bigint end, 5) w
  from alert_rules where trim(coalesce(name,'')) <> '' and lower(trim(coalesce(enabled,''))) not in ('false','no','0')),
r2 as (select * from r where thr is not null),
m as (select r2.rule_id, r2.name, r2.thr, floor(e.res_timestamp/60000) mn, count(*) n from (select distinct * from game_events) e join r2 on e.mp_event_name = r2.name
  where e.res_timestamp >= epoch_ms(timestamp '2026-01-31 12:00:00') - (r2.w + 5) * 60000 and e.res_timestamp < epoch_ms(timestamp '2026-01-31 12:00:00') group by all)
select rule_id, name, count(*) spike_minutes, sum(n)::bigint total, max(n)::bigint peak from m where n > thr
 and rule_id not in (select rule_id from alert_history where success and execution_timestamp > timestamptz '2026-01-31 12:00:00+00' - interval 300 second and execution_timestamp <= timestamptz '2026-01-31 12:00:00+00')
group by 1, 2
