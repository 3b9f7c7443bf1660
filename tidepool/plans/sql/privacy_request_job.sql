with m as (select message_id, text, ts,
  case when regexp_matches(text, '(?:user[_\s]?id|distinct[_\s]?id|id)[:\s=]+([a-zA-Z0-9_-]+)', 'i') then 1
       when regexp_matches(text, '(?:user[_\s]?id|distinct[_\s]?id)[:\s=]+([a-zA-Z0-9_-]+)', 'i') then 2
       when regexp_matches(text, '\bdistinct[_\s]?id[:\s=]+([a-zA-Z0-9_-]+)', 'i') then 3
       when regexp_matches(text, '\b([a-zA-Z0-9]{8,})\b', 'i') then 4 end up from privacy_messages where lower(text) like '%delete%' and lower(text) like '%user%' and lower(text) like '%ticket%'
 and not (text like '%:computer:%' or text like '%:white_check_mark:%' or text like '%💻%' or text like '%✅%')
 and not coalesce(list_bool_or(list_transform(reactions, lambda r: r.name in ('computer','white_check_mark'))), false)),
p as (select message_id,
 case up when 1 then regexp_extract(text, '(?:user[_\s]?id|distinct[_\s]?id|id)[:\s=]+([a-zA-Z0-9_-]+)', 1, 'i')
         when 2 then regexp_extract(text, '(?:user[_\s]?id|distinct[_\s]?id)[:\s=]+([a-zA-Z0-9_-]+)', 1, 'i')
         when 3 then regexp_extract(text, '\bdistinct[_\s]?id[:\s=]+([a-zA-Z0-9_-]+)', 1, 'i')
         when 4 then regexp_extract(text, '\b([a-zA-Z0-9]{8,})\b', 1, 'i') end distinct_id,
 case when regexp_matches(text, 'ticket\s+number\s+(\d+)', 'i') then regexp_extract(text, 'ticket\s+number\s+(\d+)', 1, 'i')
      when regexp_matches(text, 'ticket\s+(\d+)', 'i') then regexp_extract(text, 'ticket\s+(\d+)', 1, 'i')
      when regexp_matches(text, '(?:ticket[_\s]?id|ticket)[:\s=]+(\d+)', 'i') then regexp_extract(text, '(?:ticket[_\s]?id|ticket)[:\s=]+(\d+)', 1, 'i')
      when regexp_matches(text, '#(\d+)', 'i') then regexp_extract(text, '#(\d+)', 1, 'i')
      when regexp_matches(text, 'ticket[:\s=]+([a-zA-Z0-9_-]+)', 'i') then regexp_extract(text, 'ticket[:\s=]+([a-zA-Z0-9_-]+)', 1, 'i') end ticket_id,
 coalesce(try_strptime(regexp_extract(text, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::date, try_strptime(regexp_extract(text, '(\d{2}/\d{2}/\d{4})', 1), '%m/%d/%Y')::date,
   try_strptime(regexp_extract(text, '(\d{2}-\d{2}-\d{4})', 1), '%m-%d-%Y')::date, to_timestamp(ts::double)::date) request_date,
 up::int user_pattern, up = 4 needs_review
from m where up is not null),
a as (select distinct_id, max(date) d from game_events group by 1)
select message_id, p.distinct_id, ticket_id, i.install_date, a.d last_activity_date,
 case when a.d is null or date '2026-02-01' - a.d >= 14 then 'proceed' else 'defer' end decision
from p left join installs i using (distinct_id) left join a using (distinct_id)
