with e as (select * from game_events where mp_event_name='missions_state' and live_ops_id is not null and json_valid(missions_snapshot) and json_type(missions_snapshot::json)='OBJECT'),
l as (select * from e qualify row_number() over (partition by distinct_id, live_ops_id order by res_timestamp desc, counter_per_session_game_side desc nulls last) = 1),
x as (select distinct live_ops_id, lower(trim(segment_id)) seg from mission_sheet)
select distinct_id, live_ops_id, missions_snapshot::json->>'config_segment' observed_segment,
 coalesce(exists (select 1 from x where x.live_ops_id=l.live_ops_id and x.seg = lower(trim(missions_snapshot::json->>'config_segment'))), false) matches from l
