with e as (select * from game_events where date >= date '2025-03-01' and mp_country_code is not null and mp_country_code not in ('UA','IL') and distinct_id in (select distinct_id from installs))
select distinct_id, 1::bigint abandonment from e group by 1
having bool_or(mp_event_name='impression_privacy') and not bool_or(mp_event_name='click_privacy_popup_agree')
