with cols as (select unnest(['report_file','date_text','ad_unit_id','ad_unit_name','waterfall','ad_format','placement','country','device_type','idfa','idfv','user_id','revenue_text','ad_placement','platform_name']) c),
l as (select c, case c when 'report_file' then report_file when 'date_text' then date_text when 'ad_unit_id' then ad_unit_id when 'ad_unit_name' then ad_unit_name
  when 'waterfall' then waterfall when 'ad_format' then ad_format when 'placement' then placement when 'country' then country when 'device_type' then device_type
  when 'idfa' then idfa when 'idfv' then idfv when 'user_id' then user_id when 'revenue_text' then revenue_text when 'ad_placement' then ad_placement else platform_name end v
  from ad_impressions, cols),
s as (select c, case when regexp_full_match(v, '[0-9]+') then 'digits' when regexp_full_match(v, '[A-Za-z]+') then 'letters' when regexp_full_match(v, '[A-Za-z0-9]+') then 'alphanumeric'
  when regexp_full_match(v, '[A-Za-z0-9-]+') and contains(v, '-') then 'dashed' when regexp_full_match(v, '[A-Za-z0-9.]+') and contains(v, '.') then 'dotted' end shape from l where v is not null and v <> '')
select cols.c column_name, case when count(distinct shape) = 1 then min(shape) end pattern, count(shape) classified, count(*) filter (where s.c is not null and shape is null) unclassified
from cols left join s on s.c = cols.c group by cols.c
