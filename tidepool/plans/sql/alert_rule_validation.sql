with r as (select rule_id, trim(coalesce(name,'')) n, trim(coalesce(alert_threshold,'')) t, trim(coalesce(time_window_minutes,'')) w,
  lower(trim(coalesce(match_type,''))) m, lower(trim(coalesce(enabled,''))) e from alert_rules)
select rule_id, 'name' field from r where n = ''
union all select rule_id, 'alert_threshold' from r where t = '' or try_cast(t as double) is null or try_cast(t as double) <= 0
union all select rule_id, 'time_window_minutes' from r where w <> '' and not (regexp_full_match(w, '-?[0-9]+') and try_cast(w as bigint) > 0)
union all select rule_id, 'match_type' from r where m <> '' and m not in ('exact','prefix')
union all select rule_id, 'enabled' from r where e <> '' and e not in ('true','false','yes','no','1','0')
