with p as (select *, trim(case when strpos(date_text, '→') > 0 then substr(date_text, 1, strpos(date_text, '→') - 1) else date_text end) l,
  case when strpos(date_text, '→') > 0 then trim(substr(date_text, strpos(date_text, '→') + 1)) end r,
  trim(case when strpos(due_date_text, '→') > 0 then substr(due_date_text, 1, strpos(due_date_text, '→') - 1) else due_date_text end) dl from liveops_calendar),
q as (select *,
  coalesce(try_strptime(regexp_extract(l, '^([A-Za-z]+ \d{1,2}, ?\d{4})( \d{1,2}:\d{2}( ?[AaPp][Mm])?)?$', 1), '%B %d, %Y')::date, case when regexp_full_match(l, '\d{4}-\d{2}-\d{2}') then try_strptime(l, '%Y-%m-%d')::date end) ds,
  coalesce(try_strptime(regexp_extract(r, '^([A-Za-z]+ \d{1,2}, ?\d{4})( \d{1,2}:\d{2}( ?[AaPp][Mm])?)?$', 1), '%B %d, %Y')::date, case when regexp_full_match(r, '\d{4}-\d{2}-\d{2}') then try_strptime(r, '%Y-%m-%d')::date end) de,
  coalesce(try_strptime(regexp_extract(dl, '^([A-Za-z]+ \d{1,2}, ?\d{4})( \d{1,2}:\d{2}( ?[AaPp][Mm])?)?$', 1), '%B %d, %Y')::date, case when regexp_full_match(dl, '\d{4}-\d{2}-\d{2}') then try_strptime(dl, '%Y-%m-%d')::date end) dd
 from p)
select page_id, name, liveop_type, ds date_start, de date_end from q where ds is not null
 and (ds between date '2025-12-01' and date '2025-12-31' or (de is not null and ds <= date '2025-12-31' and de >= date '2025-12-01'))
