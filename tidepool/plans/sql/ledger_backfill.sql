with a as (select distinct_id, max(date) d from game_events group by 1)
select l.distinct_id, l.ticket_id, l.inserted_at,
 case when l.install_date is null or l.last_activity_date is null then i.install_date else l.install_date end install_date,
 case when l.install_date is null or l.last_activity_date is null then a.d else l.last_activity_date end last_activity_date
from deletion_ledger l left join installs i using (distinct_id) left join a using (distinct_id)
