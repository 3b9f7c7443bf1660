with e as (select distinct * from game_events)
select 'screen' breakdown, date, screen_name as value, count(*) events, count(distinct distinct_id) users, 0.0 value_sum from e where mp_event_name='impression_screen' group by all
union all
select 'error', date, error_code, count(*), count(distinct distinct_id), 0.0 from e where mp_event_name='client_error' group by all
union all
select 'purchase', date, currency, count(*), count(distinct distinct_id), sum(coalesce(price_usd,0)) from e where mp_event_name='purchase_successful' group by all
