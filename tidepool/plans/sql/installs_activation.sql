select install_date, count(*) new_users,
 count(*) filter (where exists (select 1 from game_events e where e.distinct_id=i.distinct_id and e.mp_event_name='ftue_step_8' and e.date=i.install_date)) activated,
 100.0*activated/count(*) activation_pct
from installs i group by install_date
