select distinct_id, count(*) penny_count, make_timestamp(floor(max(res_timestamp))::bigint*1000) last_time from (select distinct * from game_events) e
where mp_event_name='purchase_successful' and date >= date '2025-03-01' and price_original = 0.01 and distinct_id in (select distinct_id from installs) group by 1 having count(*) >= 2
