with p as (select *, coalesce(try_strptime(date_text, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']), try_strptime(substr(date_text,1,10), '%Y-%m-%d')) ts from ad_impressions)
select ts as timestamp, ts::date date, ad_unit_id, ad_unit_name, waterfall, ad_format, placement, upper(country) country, device_type, idfa, idfv, user_id,
 coalesce(try_cast(revenue_text as double), 0) revenue, ad_placement, case when lower(platform_name)='ios' then 'Apple' else 'Android' end platform
from p where ts is not null
