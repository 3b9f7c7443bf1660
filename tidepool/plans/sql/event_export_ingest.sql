with l as (select *, json_valid(line) v from raw_exports),
c as (select file_name, line_no, line::json j from l where v and json_type(line::json) = 'OBJECT' and json_type(line::json->'event') = 'VARCHAR'
   and json_type(line::json->'properties') = 'OBJECT' and json_type(line::json->'properties'->'time') in ('UBIGINT','BIGINT','DOUBLE')),
k as (select file_name, line_no, j->>'event' event_name, (j->'properties'->>'time')::double t, j->'properties'->>'distinct_id' distinct_id, json_extract_string(j->'properties', '$."$insert_id"') ins from c),
i as (select *, case when coalesce(ins,'') <> '' then ins else concat_ws('_', coalesce(distinct_id,'unknown'), floor(t)::bigint::varchar, event_name) end event_id from k)
select event_id, arg_min(to_timestamp(t), (file_name, line_no)) event_timestamp, arg_min(event_name, (file_name, line_no)) event_name, arg_min(distinct_id, (file_name, line_no)) distinct_id from i group by 1
