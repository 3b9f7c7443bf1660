with u as (select distinct_id, date_trunc('month', install_date)::date signup_month from installs),
s as (select signup_month, count(*) cohort_size from u group by 1)
select u.signup_month, (e.date - u.signup_month)::int day_offset, count(distinct e.distinct_id) active_users, any_value(s.cohort_size) cohort_size
from game_events e join u using (distinct_id) join s using (signup_month) where e.date >= u.signup_month group by all
