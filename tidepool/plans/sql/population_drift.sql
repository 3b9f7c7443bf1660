with e as (select *, case when version_float >= 0.37 and version_float < 0.38 then 'old' when version_float >= 0.38 and version_float < 0.39 then 'new' else 'other' end rel from game_events),
e2 as (select rel, coalesce(columns(* exclude (rel))::varchar, '<null>') from e),
u0 as (unpivot e2 on columns(* exclude (rel)) into name column_name value v0),
u as (select rel, column_name, case when v0 = '<null>' then null else v0 end v from u0),
types as (select column_name, column_type from (describe game_events)),
t as (select u.column_name, rel, bool_or(case when v is null then false
   when column_type in ('DOUBLE','BIGINT','INTEGER','FLOAT') then try_cast(v as double) <> 0
   when column_type = 'VARCHAR' then trim(v) not in ('', '0', '0.0', '0.00')
   else true end) filled from u join types using (column_name) group by all),
p as (select column_name, coalesce(bool_or(filled) filter (where rel='old'), false) o, coalesce(bool_or(filled) filter (where rel='new'), false) n,
  coalesce(bool_or(filled) filter (where rel='other'), false) x from t group by 1)
select column_name, case when o then 'became_empty' else 'became_filled' end change, x dismissed from p where o <> n
