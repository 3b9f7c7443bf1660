select distinct p.distinct_id from game_events p join game_events r on r.device_id = p.device_id and r.mp_event_name='impression_restore_user_state_by_device_id'
 and r.res_timestamp between p.res_timestamp and p.res_timestamp + 120000
where p.mp_event_name='impression_privacy' and p.mp_os='Android' and p.device_id is not null and p.res_timestamp >= epoch_ms(timestamp '2026-01-30 00:00:00')
