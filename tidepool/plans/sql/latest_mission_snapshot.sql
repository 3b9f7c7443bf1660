select distinct_id, max(res_timestamp) res_timestamp from game_events where mp_event_name='missions_state' and missions_snapshot is not null group by 1
