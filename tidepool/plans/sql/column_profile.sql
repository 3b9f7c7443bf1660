with l as (
  select 'mp_os' c, null::double num, mp_os txt from game_events union all select 'mp_country_code', null, mp_country_code from game_events
  union all select 'currency', null, currency from game_events union all select 'screen_name', null, screen_name from game_events
  union all select 'version_float', version_float, null from game_events union all select 'chapter', chapter, null from game_events
  union all select 'credit_balance', credit_balance, null from game_events union all select 'price_usd', price_usd, null from game_events),
g as (select c column_name, count(*) rows, count(*) - count(coalesce(num::varchar, txt)) nulls, count(distinct coalesce(num::varchar, txt)) dist,
  min(num) mn, max(num) mx, avg(num) mean, median(num) med, stddev_samp(num) sd, bool_and(num = floor(num)) integral,
  min(length(txt)) minl, max(length(txt)) maxl, bool_or(num is not null) isnum from l group by 1),
k as (select *, case when dist < 20 or dist < (rows - nulls) * 0.01 then 'fixed_set' when column_name in ('version_float','chapter','credit_balance','price_usd') then 'numeric' else 'text' end kind from g)
select column_name, kind, rows, nulls, dist "distinct",
 case when kind='numeric' then mn end "min", case when kind='numeric' then mx end "max", case when kind='numeric' then mean end mean,
 case when kind='numeric' then med end median, case when kind='numeric' then sd end stddev, case when kind='numeric' then integral end all_integral,
 case when kind='text' then minl end::int min_length, case when kind='text' then maxl end::int max_length, case when kind='text' then dist = rows - nulls end all_unique
from k
