select date, version_float, count(distinct distinct_id) users, count(distinct case when mp_country_code in ('BR','MX','IN','UA') then distinct_id end) low_payer_users
from game_events where version_float is not null group by all having users > 1000 or low_payer_users > 100
