with r as (select rule_id, trim(name) name, case when lower(trim(coalesce(match_type,'')))='prefix' then 'prefix' else 'exact' end mt
  from alert_rules where trim(coalesce(name,'')) <> '' and lower(trim(coalesce(enabled,''))) not in ('false','no','0')),
m as (select r.rule_id, e.distinct_id, e.res_timestamp t from game_events e join r on (r.mt='exact' and e.mp_event_name = r.name) or (r.mt='prefix' and starts_with(e.mp_event_name, r.name))),
w as (select rule_id, distinct_id, unnest([floor(t/600000)*600000, floor(t/600000)*600000 - 600000]) ws, t from m)
select rule_id, make_timestamp(ws::bigint*1000) window_start, count(distinct distinct_id) affected_users from w where t >= ws and t < ws + 900000 group by all
