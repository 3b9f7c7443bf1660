with p as (select *, coalesce(try_strptime(date_text, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']), try_strptime(substr(date_text,1,10), '%Y-%m-%d')) ts from ad_impressions),
t as (select ts as timestamp, ts::date date, ad_unit_id, ad_format, upper(country) country, user_id, coalesce(try_cast(revenue_text as double), 0) revenue,
  case when lower(platform_name)='ios' then 'Apple' else 'Android' end platform, report_file from p where ts is not null)
select timestamp, date, ad_unit_id, ad_format, country, user_id, revenue, platform from t where date not between date '2026-01-30' and date '2026-01-31'
union all
select timestamp, date, ad_unit_id, ad_format, country, user_id, revenue, platform from t where date between date '2026-01-30' and date '2026-01-31' and report_file like '%\_restated.csv' escape '\'
