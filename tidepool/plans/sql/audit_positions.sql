with e as (select * from game_events where mp_event_name='missions_state' and live_ops_id is not null and json_valid(missions_snapshot) and json_type(missions_snapshot::json)='OBJECT'),
l as (select * from e qualify row_number() over (partition by distinct_id, live_ops_id order by res_timestamp desc, counter_per_session_game_side desc nulls last) = 1),
o0 as (select distinct_id, live_ops_id, lower(trim(missions_snapshot::json->>'config_segment')) seg, unnest(from_json(missions_snapshot::json->'mission_tasks', '["json"]')) t from l),
o as (select distinct_id, live_ops_id, seg, (t->>'position')::int position, t->>'mission_type' mt, (t->>'target_amount')::bigint ta, (t->>'item_id_1')::bigint i1, (t->>'item_quantity_1')::bigint q1 from o0),
s as (select *, lower(trim(segment_id)) sg from mission_sheet qualify row_number() over (partition by live_ops_id, lower(trim(segment_id)) order by sheet_row desc) = 1),
x as (select live_ops_id, sg, unnest(range(1,9))::int position, unnest([sub1_type,sub2_type,sub3_type,sub4_type,sub5_type,sub6_type,sub7_type,sub8_type]) t,
  unnest([sub1_amount,sub2_amount,sub3_amount,sub4_amount,sub5_amount,sub6_amount,sub7_amount,sub8_amount]) a,
  unnest([sub1_reward_id,sub2_reward_id,sub3_reward_id,sub4_reward_id,sub5_reward_id,sub6_reward_id,sub7_reward_id,sub8_reward_id]) i,
  unnest([sub1_reward_count,sub2_reward_count,sub3_reward_count,sub4_reward_count,sub5_reward_count,sub6_reward_count,sub7_reward_count,sub8_reward_count]) c from s),
xe as (select live_ops_id, sg, position, trim(t) mt, try_cast(trim(a) as double)::bigint ta, try_cast(trim(i) as double)::bigint ri, try_cast(trim(c) as double)::bigint rc from x where t is not null and trim(t) <> ''),
users as (select distinct o.distinct_id, o.live_ops_id, o.seg from o where o.position between 1 and 8 and exists (select 1 from xe where xe.live_ops_id=o.live_ops_id and xe.sg=o.seg)),
ou as (select o.* from o join users using (distinct_id, live_ops_id, seg) where o.position between 1 and 8),
eu as (select users.distinct_id, xe.* from users join xe on xe.live_ops_id=users.live_ops_id and xe.sg=users.seg),
j as (select coalesce(ou.distinct_id, eu.distinct_id) distinct_id, coalesce(ou.live_ops_id, eu.live_ops_id) live_ops_id, coalesce(ou.position, eu.position) position,
  ou.distinct_id is not null has_o, eu.distinct_id is not null has_e,
  list_sort(list_filter([case when coalesce(lower(trim(ou.mt)),'') <> coalesce(lower(trim(eu.mt)),'') then 'mission_type' end,
   case when ou.ta is distinct from eu.ta then 'target_amount' end, case when ou.i1 is distinct from eu.ri then 'item_id_1' end,
   case when ou.q1 is distinct from eu.rc then 'item_quantity_1' end], lambda v: v is not null)) f
  from ou full join eu on ou.distinct_id=eu.distinct_id and ou.live_ops_id=eu.live_ops_id and ou.position=eu.position)
select distinct_id, live_ops_id, position, case when not has_o then 'missing_observed' when not has_e then 'missing_expected' else array_to_string(f, ',') end differences
from j where not has_o or not has_e or len(f) > 0
