with e as (select distinct * from game_events where chapter is not null)
select distinct_id, date, round(chapter)::bigint chapter, count(*) events, count(*) filter (where mp_event_name='purchase_successful') purchases,
 sum(case when mp_event_name='purchase_successful' then coalesce(price_usd,0) when mp_event_name='rewarded_video_revenue_from_impression_data' then coalesce(revenue,0) else 0 end) revenue,
 sum(case when mp_event_name='generation' then -coalesce(delta_credits,0) else 0 end) credits_spent,
 arg_min(credit_balance, (res_timestamp, coalesce(counter_per_session_game_side, -4611686018427387904))) filter (where credit_balance is not null) first_credit_balance,
 arg_max(credit_balance, (res_timestamp, coalesce(counter_per_session_game_side, -4611686018427387904))) filter (where credit_balance is not null) last_credit_balance
from e group by all
