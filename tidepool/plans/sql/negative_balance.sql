select distinct_id, count(*) negative_events, make_timestamp(floor(min(res_timestamp))::bigint*1000) first_time,
 min(case when credit_balance is null then metapoint_balance when metapoint_balance is null then credit_balance else least(credit_balance, metapoint_balance) end) lowest_value
from (select distinct * from game_events) e where date >= date '2025-03-01' and (credit_balance < 0 or metapoint_balance < 0)
and distinct_id in (select distinct_id from installs) group by 1
