with t as (select * from deletion_ledger l where inserted_at = (select min(inserted_at) from deletion_ledger x where x.ticket_id=l.ticket_id)
   qualify row_number() over (partition by ticket_id order by processor_request_id_2 nulls last) = 1),
c as (select * from deletion_ledger l where inserted_at = (select max(inserted_at) from deletion_ledger x where x.ticket_id=l.ticket_id)
   qualify row_number() over (partition by ticket_id order by processor_request_id_2 nulls last) = 1)
select t.ticket_id, t.distinct_id, coalesce(c.status_profiles, t.status_profiles) status_profiles, coalesce(c.status_attribution, t.status_attribution) status_attribution,
 coalesce(c.status_ads, t.status_ads) status_ads, coalesce(c.status_support, t.status_support) status_support, coalesce(c.status_warehouse, t.status_warehouse) status_warehouse
from t join c using (ticket_id) where not (coalesce(c.is_request_completed, false) and c.status_warehouse = 'manual')
