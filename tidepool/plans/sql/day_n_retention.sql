with n as (select unnest([1,7,30]) day_n)
select i.install_date, n.day_n::int day_n, count(*) cohort_size,
 count(*) filter (where exists (select 1 from game_events e where e.distinct_id=i.distinct_id and e.date = i.install_date + n.day_n))::bigint retained,
 100.0*retained/count(*) retention_pct
from installs i cross join n where i.install_date < date '2026-02-01' - n.day_n group by all
