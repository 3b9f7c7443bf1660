select distinct_id, count(*) high_events, make_timestamp(floor(min(res_timestamp))::bigint*1000) first_time, max(credit_balance) peak_credits, max(metapoint_balance) peak_metapoints
from (select distinct * from game_events) e where date >= date '2025-03-01' and (credit_balance > 245000 or metapoint_balance > 850000)
and distinct_id in (select distinct_id from installs) group by 1
