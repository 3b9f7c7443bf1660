select distinct distinct_id, res_timestamp, date, price_usd from game_events g where mp_event_name='purchase_click'
and not exists (select 1 from game_events s where s.mp_event_name='purchase_successful' and s.distinct_id=g.distinct_id)
