with e as (select distinct * from game_events where date >= date '2025-03-01'),
u as (select distinct_id, install_date, epoch_ms(install_date::timestamp) s from installs),
q as (select u.distinct_id, max(round(e.chapter))::bigint max_chapter, min(e.res_timestamp) t
  from e join u using (distinct_id) where e.mp_event_name='scapes_tasks_new_chapter' and round(e.chapter) >= 20 and e.res_timestamp <= u.s + 86400000 group by 1)
select q.distinct_id, max_chapter, make_timestamp(floor(t)::bigint*1000) chapter_20_time, (floor(t) - u.s)/3600000.0 hours_taken
from q join u using (distinct_id)
where not exists (select 1 from e where e.distinct_id=q.distinct_id and e.mp_event_name='purchase_successful' and e.res_timestamp between u.s and u.s + 86400000)
