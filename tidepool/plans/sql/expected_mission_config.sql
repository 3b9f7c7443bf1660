with s as (select *, lower(trim(segment_id)) seg from mission_sheet qualify row_number() over (partition by live_ops_id, lower(trim(segment_id)) order by sheet_row desc) = 1),
l as (select live_ops_id, seg, unnest(range(1,9)) p, unnest([sub1_type,sub2_type,sub3_type,sub4_type,sub5_type,sub6_type,sub7_type,sub8_type]) t,
  unnest([sub1_amount,sub2_amount,sub3_amount,sub4_amount,sub5_amount,sub6_amount,sub7_amount,sub8_amount]) a,
  unnest([sub1_reward_id,sub2_reward_id,sub3_reward_id,sub4_reward_id,sub5_reward_id,sub6_reward_id,sub7_reward_id,sub8_reward_id]) i,
  unnest([sub1_reward_count,sub2_reward_count,sub3_reward_count,sub4_reward_count,sub5_reward_count,sub6_reward_count,sub7_reward_count,sub8_reward_count]) c from s)
select live_ops_id, seg segment, p::int position, trim(t) mission_type, try_cast(trim(a) as double)::bigint target_amount,
 try_cast(trim(i) as double)::bigint reward_id, try_cast(trim(c) as double)::bigint reward_count
from l where t is not null and trim(t) <> ''
