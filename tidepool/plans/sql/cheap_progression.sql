with d as (select distinct_id, date, count(*) filter (where mp_event_name='scapes_tasks_new_chapter') chapters,
  -sum(delta_credits) filter (where mp_event_name='generation') spent,
  count(*) filter (where mp_event_name='generation' and delta_credits is not null) g
 from (select distinct * from game_events) e where date >= date '2025-03-01' and distinct_id in (select distinct_id from installs) group by all)
select distinct_id, count(*) cheap_days, min(spent/chapters) min_credits_per_chapter from d where chapters > 5 and g > 0 and spent/chapters <= 500 group by 1
