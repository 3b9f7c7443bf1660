with b as (select distinct distinct_id from game_events where date >= date '2026-01-18' and date < date '2026-01-25'),
r as (select distinct distinct_id from game_events where date >= date '2026-01-25' and date < date '2026-02-01')
select count(*) base_users, count(r.distinct_id) returned_users, case when count(*)=0 then null else count(r.distinct_id)/count(*) end rolling_retention
from b left join r using (distinct_id)
