with f as (
with e as (select distinct * from game_events where date < date '2026-02-01'),
d as (select distinct_id, date, sum(case when mp_event_name='generation' then -coalesce(delta_credits,0) when mp_event_name='bubble_purchase' then coalesce(bubble_cost,0) else 0 end) spend,
  max(round(chapter)) ch from e group by all),
r as (select *, row_number() over (partition by distinct_id order by date desc) rn from d where spend > 0)
select d.distinct_id, (select median(spend) from r where r.distinct_id=d.distinct_id and rn <= 14) median_14,
 count(*) filter (where spend > 0) spend_days, max(ch)::bigint last_chapter, (date '2026-02-01' - max(date))::int days_idle
from d group by d.distinct_id
)
select distinct_id, case when not (spend_days >= 1 and days_idle <= 45) then 'default'
 when median_14 > 5500 and spend_days > 4 then case when last_chapter < 12 then 'whale_early' else 'whale_late' end
 when median_14 between 3500 and 5500 and spend_days > 4 then case when last_chapter < 12 then 'dolphin_early' else 'dolphin_late' end
 when median_14 < 3500 and last_chapter >= 12 then 'minnow_late' else 'default' end segment from f
