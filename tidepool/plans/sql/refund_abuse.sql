with o as (select distinct distinct_id, google_order_number from game_events where mp_event_name='purchase_successful' and mp_os='Android' and date >= date '2025-05-15'
   and google_order_number is not null and distinct_id in (select distinct_id from installs)),
r as (select distinct order_number from store_orders where financial_status='Refund' and order_charged_date >= date '2025-06-01'),
g as (select distinct_id, count(*) orders, count(r.order_number) refunded_orders from o left join r on r.order_number=o.google_order_number group by 1)
select distinct_id, orders, refunded_orders, refunded_orders/orders refund_share from g where orders > 5 and refunded_orders/orders > 0.25
