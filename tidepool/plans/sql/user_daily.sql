with e as (select distinct * from game_events where date < date '2026-02-01')
select distinct_id, date, count(*) events, count(*) filter (where mp_event_name='purchase_successful') purchases,
 coalesce(sum(price_usd) filter (where mp_event_name='purchase_successful'),0) purchase_revenue,
 coalesce(sum(revenue) filter (where mp_event_name='rewarded_video_revenue_from_impression_data'),0) ad_revenue,
 purchase_revenue + ad_revenue total_revenue,
 coalesce(sum(-delta_credits) filter (where mp_event_name='generation'),0) + coalesce(sum(bubble_cost) filter (where mp_event_name='bubble_purchase'),0) credits_spent,
 arg_min(chapter, (res_timestamp, coalesce(counter_per_session_game_side, -4611686018427387904))) filter (where chapter is not null) first_chapter,
 arg_max(chapter, (res_timestamp, coalesce(counter_per_session_game_side, -4611686018427387904))) filter (where chapter is not null) last_chapter
from e group by all
