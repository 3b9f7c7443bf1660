with e as (select *, case when version_float >= 0.37 and version_float < 0.38 then 'old' when version_float >= 0.38 and version_float < 0.39 then 'new' end rel from game_events),
l as (select rel, c, v from e, (select unnest(['mp_os','mp_country_code','currency','payment_platform','screen_name','error_code']) c) cols
  cross join lateral (select case c when 'mp_os' then mp_os when 'mp_country_code' then mp_country_code when 'currency' then currency when 'payment_platform' then payment_platform when 'screen_name' then screen_name else error_code end v)
  where rel is not null),
p as (select c, v, bool_or(rel='old') o, bool_or(rel='new') n from l where v is not null group by all),
cols as (select unnest(['mp_os','mp_country_code','currency','payment_platform','screen_name','error_code']) c)
select cols.c column_name, count(p.v) filter (where n and not o) new_value_count,
 coalesce(list_sort(list(p.v) filter (where n and not o))[1:20], []) new_values,
 count(p.v) filter (where o) old_distinct, count(p.v) filter (where n) new_distinct
from cols left join p using (c) group by cols.c
