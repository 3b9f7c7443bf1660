select mp_event_name, date_trunc('minute', make_timestamp(floor(res_timestamp)::bigint*1000)) "minute", count(*) event_count
from (select distinct * from game_events) group by all having count(*) > 5
