with e as (select * from game_events where res_timestamp >= epoch_ms(timestamp '2026-01-30') and res_timestamp < epoch_ms(timestamp '2026-01-31'))
select count(distinct distinct_id) filter (where mp_event_name='client_error') affected_users, count(distinct distinct_id) active_users,
 case when count(distinct distinct_id)=0 then null else count(distinct distinct_id) filter (where mp_event_name='client_error') / count(distinct distinct_id) end affected_share from e
