select distinct_id, mp_event_name, res_timestamp, date, make_timestamp(floor(res_timestamp)::bigint * 1000) event_time from game_events
where res_timestamp >= epoch_ms(timestamp '2026-01-01 00:00:00') and res_timestamp < epoch_ms(timestamp '2026-01-08 00:00:00')
