select history_id, rule_id, execution_date,
 coalesce(sum(success::int) over (partition by rule_id, channel, execution_date order by execution_timestamp, history_id rows between unbounded preceding and 1 preceding),0) >= 3 capped
from alert_history where alert_generated and resolution='H'
