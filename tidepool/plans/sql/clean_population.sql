select distinct_id, mp_event_name, res_timestamp, date, mp_country_code, price_usd from game_events
where mp_country_code is not null and mp_country_code not in ('UA','IL','AM') and distinct_id in (select distinct_id from installs)
 and not (mp_event_name='purchase_successful' and (currency is not distinct from 'UAH' or price_original is not distinct from 0.01))
