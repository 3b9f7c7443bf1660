with c as (select unnest(['revenue_text','ad_format','idfa','country','date_text']) column_name),
l as (select column_name, case column_name when 'revenue_text' then revenue_text when 'ad_format' then ad_format when 'idfa' then idfa when 'country' then country else date_text end v from ad_impressions, c),
k as (select column_name, v, v is null or v = '' empty,
  case column_name when 'revenue_text' then try_cast(v as double) between 0 and 100
   when 'ad_format' then trim(v) in ('REWARD','INTER','BANNER')
   when 'idfa' then regexp_full_match(v, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
   when 'country' then regexp_full_match(v, '[A-Za-z]{2}')
   else (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') and try_strptime(v, ['%Y-%m-%d %H:%M:%S.%f','%Y-%m-%d %H:%M:%S']) is not null)
     or (regexp_full_match(v, '\d{4}-\d{2}-\d{2}') and try_strptime(v, '%Y-%m-%d') is not null) end ok from l)
select column_name, count(*) filter (where not empty) tested, count(*) filter (where not empty and coalesce(ok,false)) valid, count(*) filter (where empty) nulls,
 case when count(*) filter (where not empty) = 0 then null else (count(*) filter (where not empty and coalesce(ok,false)))::double / count(*) filter (where not empty) end valid_ratio
from k group by 1
