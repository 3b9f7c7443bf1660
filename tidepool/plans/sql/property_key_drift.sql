with l as (select case when json_valid(line) then line::json end j from raw_exports),
v as (select j, (j->'properties'->>'time')::double t from l where json_type(j) = 'OBJECT' and json_type(j->'properties') = 'OBJECT' and json_type(j->'properties'->'time') in ('UBIGINT','BIGINT','DOUBLE')),
d as (select *, to_timestamp(t)::date dy from v),
b as (select min(dy) f, max(dy) l from d),
k as (select dy, unnest(json_keys(j->'properties')) key_name, j from d),
s as (select key_name, bool_or(dy = (select f from b)) o, bool_or(dy = (select l from b)) n from k group by 1),
nv as (select key_name, count(distinct json_extract(j->'properties', '$."' || key_name || '"')::varchar) dv,
  count(*) filter (where json_type(json_extract(j->'properties', '$."' || key_name || '"')) = 'NULL') nn from k where dy = (select l from b) group by 1)
select s.key_name, case when n then 'added' else 'missing' end status, case when n then dv end::bigint distinct_values, case when n then nn end::bigint null_values
from s left join nv using (key_name) where o <> n
