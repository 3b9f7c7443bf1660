select date, count(distinct distinct_id) dau,
 (select count(distinct distinct_id) from game_events where date between date '2026-01-24' and date '2026-01-31') wau,
 (select count(distinct distinct_id) from game_events where date between date '2026-01-01' and date '2026-01-31') mau
from game_events where date <= date '2026-01-31' group by date
