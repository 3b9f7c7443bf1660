with t as (select ticket_id, first(distinct_id) distinct_id,
  bool_or(lower(trim(status_profiles)) in ('completed','done')) a, bool_or(lower(trim(status_attribution)) in ('completed','done')) b, bool_or(lower(trim(status_ads)) in ('completed','done')) c
  from deletion_ledger where distinct_id is not null group by 1),
ids as (select distinct_id, list_distinct(list_filter([idfa, gaid], lambda x: x is not null and x <> '')) d from installs)
select ticket_id, 'analytics' processor, coalesce(a, false) complete from t
union all select ticket_id, 'attribution', coalesce(b, false) from t
union all select t.ticket_id, 'ads', coalesce(c, false) or coalesce(len(ids.d), 0) = 0 from t left join ids using (distinct_id)
