with p as (select *, coalesce(try_strptime(date_text, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']), try_strptime(substr(date_text,1,10), '%Y-%m-%d')) ts from ad_impressions)
select ts::date date, ad_format, upper(country) country, count(*) impressions, sum(coalesce(try_cast(revenue_text as double), 0)) revenue
from p where ts is not null and ts::date >= date '2026-01-25' group by all
