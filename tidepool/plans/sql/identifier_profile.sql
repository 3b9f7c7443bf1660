with l as (select c column_name, v from (select unnest(['user_id','idfa','idfv','ad_unit_id']) c) cols, ad_impressions
  cross join lateral (select case c when 'user_id' then user_id when 'idfa' then idfa when 'idfv' then idfv else ad_unit_id end v)),
k as (select column_name, case when regexp_full_match(v, '[0-9]+') then 'numeric' when regexp_full_match(v, '[A-Za-z0-9]+') then 'alphanumeric'
  when regexp_full_match(v, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') then 'uuid'
  when length(v) % 4 = 0 and regexp_full_match(v, '[A-Za-z0-9+/]+={0,2}') then 'base64' else 'other' end class from l where v is not null and v <> ''),
g as (select column_name, class, count(*) count from k group by all)
select column_name, class, count, count / sum(count) over (partition by column_name) share, count / sum(count) over (partition by column_name) > 0.9 dominant from g
