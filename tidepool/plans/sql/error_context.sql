with e as (select distinct distinct_id, res_timestamp, mp_event_name, error_code from (select distinct * from game_events)),
er as (select * from (select distinct * from game_events) where mp_event_name='client_error'),
c as (select er.distinct_id, er.res_timestamp, er.error_code, hash(er) h, min(abs(o.res_timestamp - er.res_timestamp)) gap
  from er left join e o on o.distinct_id=er.distinct_id and o.mp_event_name <> 'client_error' and abs(o.res_timestamp - er.res_timestamp) <= 600000 group by all)
select distinct_id, res_timestamp, error_code, gap gap_ms from c
