select distinct_id, count(*) chapter1_purchases from (select distinct * from game_events) e
where mp_event_name='purchase_successful' and round(chapter) = 1 and distinct_id in (select distinct_id from installs where install_date >= date '2025-03-01')
group by 1 having count(*) > 1
