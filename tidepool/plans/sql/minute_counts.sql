select mp_event_name, date_trunc('minute', make_timestamp(floor(res_timestamp)::bigint*1000)) "minute", count(*) event_count
from (select distinct * from game_events) where res_timestamp >= epoch_ms(timestamp '2026-01-31 00:00:00') and res_timestamp < epoch_ms(timestamp '2026-01-31 06:00:00') group by all
