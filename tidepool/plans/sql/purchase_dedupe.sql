select purchase_id, date, max(price_usd) price_usd, count(*) events, count(distinct distinct_id) distinct_users
from game_events where mp_event_name='purchase_successful' and purchase_id is not null group by all
