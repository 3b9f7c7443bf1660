with numw as (select res_timestamp::double res_timestamp, counter_per_session_game_side::double counter_per_session_game_side, version_float::double version_float, chapter::double chapter, credit_balance::double credit_balance, metapoint_balance::double metapoint_balance, delta_credits::double delta_credits, price_original::double price_original, price_usd::double price_usd, revenue::double revenue, end_of_content::double end_of_content, mode_status::double mode_status, bubble_cost::double bubble_cost, is_turbo_tip_jar::double is_turbo_tip_jar, live_ops_id::double live_ops_id, race_live_ops_id::double race_live_ops_id, race_board_level::double race_board_level, cycle::double cycle, goal_item_id_1::double goal_item_id_1, recipes_milestone_id::double recipes_milestone_id from game_events),
u as (unpivot numw on columns(*) into name column_name value v),
g as (select column_name, min(v) mn, max(v) mx, count(v) n, count(*) filter (where v between 1577836800 and 1893456000) ins, count(*) filter (where v between 1577836800000 and 1893456000000) inms from u group by 1)
select column_name, case when mx > 2e10 then 'ms' else 's' end unit,
 make_timestamp((floor(mn * case when mx > 2e10 then 1 else 1000 end))::bigint * 1000) min_time, make_timestamp((floor(mx * case when mx > 2e10 then 1 else 1000 end))::bigint * 1000) max_time,
 (n - case when mx > 2e10 then inms else ins end)::bigint out_of_range
from g where contains(lower(column_name), 'time') or (n > 0 and (ins = n or inms = n))
