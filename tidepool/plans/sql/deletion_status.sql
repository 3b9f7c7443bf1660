with l as (select *, lower(trim(status_profiles)) in ('completed','done') a, lower(trim(status_attribution)) in ('completed','done') b,
   lower(trim(status_ads)) in ('completed','done') c, lower(trim(status_support)) in ('completed','done') d, lower(trim(status_warehouse)) in ('completed','done') e from deletion_ledger),
g as (select ticket_id, arg_max(distinct_id, inserted_at) distinct_id, coalesce(bool_or(a),false) a, coalesce(bool_or(b),false) b, coalesce(bool_or(c),false) c, coalesce(bool_or(d),false) d, coalesce(bool_or(e),false) e from l group by 1)
select ticket_id, (a::int+b::int+c::int+d::int+e::int)::int completed_steps, a and b and c milestone, a and b and c and d and e closed,
 concat_ws(',', case when not a then 'profiles' end, case when not b then 'attribution' end, case when not c then 'ads' end, case when not d then 'support' end, case when not e then 'warehouse' end) pending
from g
