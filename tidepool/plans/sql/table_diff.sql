with p as (select user_id, date_text, ad_unit_id, arg_min((revenue_text, country, placement), revenue_text) r from ad_impressions where not report_file like '%_restated.csv' group by all),
s as (select user_id, date_text, ad_unit_id, arg_min((revenue_text, country, placement), revenue_text) r from ad_impressions where report_file like '%_restated.csv' group by all)
select coalesce(p.user_id, s.user_id) user_id, coalesce(p.date_text, s.date_text) date_text, coalesce(p.ad_unit_id, s.ad_unit_id) ad_unit_id,
 case when s.ad_unit_id is null and s.user_id is null and s.date_text is null then 'prod_only' when p.ad_unit_id is null and p.user_id is null and p.date_text is null then 'stage_only'
 when p.r is not distinct from s.r then 'same' else 'changed' end status
from p full join s on p.user_id is not distinct from s.user_id and p.date_text is not distinct from s.date_text and p.ad_unit_id is not distinct from s.ad_unit_id
