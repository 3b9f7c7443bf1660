select distinct_id, res_timestamp from (select distinct * from game_events) where mp_event_name='purchase_successful'
