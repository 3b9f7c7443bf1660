with e as (select distinct * from game_events where chapter is not null and distinct_id in (select distinct_id from installs)),
r as (select distinct_id, date, round(chapter) ch,
  arg_min(credit_balance, (res_timestamp, coalesce(counter_per_session_game_side, -4611686018427387904))) filter (where credit_balance is not null) fb,
  arg_max(credit_balance, (res_timestamp, coalesce(counter_per_session_game_side, -4611686018427387904))) filter (where credit_balance is not null) lb,
  sum(case when mp_event_name='purchase_successful' then coalesce(price_usd,0) when mp_event_name='rewarded_video_revenue_from_impression_data' then coalesce(revenue,0) else 0 end) rev
 from e group by all)
select distinct_id, count(*) candidate_rows, max(fb) max_first_balance from r where ch between 1 and 3 and (fb > 4990 or lb > 4950) group by 1 having sum(rev) = 0
