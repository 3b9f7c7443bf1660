with e as (select * from game_events where mp_event_name='missions_state' and live_ops_id is not null and json_valid(missions_snapshot) and json_type(missions_snapshot::json)='OBJECT'),
l as (select * from e qualify row_number() over (partition by distinct_id, live_ops_id order by res_timestamp desc, counter_per_session_game_side desc nulls last) = 1),
t as (select distinct_id, live_ops_id, missions_snapshot::json->>'config_segment' config_segment, unnest(from_json(missions_snapshot::json->'mission_tasks', '["json"]')) task from l)
select distinct_id, live_ops_id, config_segment, (task->>'position')::bigint position, task->>'mission_type' mission_type, (task->>'target_amount')::bigint target_amount,
 (task->>'item_id_1')::bigint item_id_1, (task->>'item_quantity_1')::bigint item_quantity_1 from t
