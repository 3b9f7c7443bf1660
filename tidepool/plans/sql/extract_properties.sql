with e as (select *, case when json_valid(race_snapshot) then race_snapshot::json end j from game_events where mp_event_name='race_state')
select distinct_id, res_timestamp, case when json_type(j->'config_segment')='VARCHAR' then j->>'config_segment' end config_segment,
 case when json_type(j->'current_level') in ('UBIGINT','BIGINT') then (j->>'current_level')::bigint end current_level,
 case when json_type(j->'target_points') in ('UBIGINT','BIGINT') then (j->>'target_points')::bigint end target_points
from e where case when json_type(j->'target_points') in ('UBIGINT','BIGINT') then (j->>'target_points')::bigint end >= 1000
