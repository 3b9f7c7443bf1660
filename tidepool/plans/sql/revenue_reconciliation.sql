with g as (select google_order_number o, min(date) gd, max(price_original) gp from game_events where mp_event_name='purchase_successful' and google_order_number is not null group by 1),
c as (select order_number, arg_min(order_charged_date, (order_charged_timestamp, order_charged_date)) sd, arg_min(charged_amount, (order_charged_timestamp, order_charged_date)) amt from store_orders where financial_status='Charged' group by 1),
r as (select order_number, bool_or(financial_status in ('Refund','Chargeback')) refunded from store_orders group by 1),
s as (select c.*, r.refunded from c left join r using (order_number)),
j as (select g.*, s.* from g full join s on s.order_number = g.o)
select coalesce(gd, sd) date, count(*) filter (where o is not null and order_number is not null)::bigint matched, count(*) filter (where o is not null and order_number is null)::bigint game_only,
 count(*) filter (where o is null)::bigint store_only, count(*) filter (where o is not null and order_number is not null and refunded)::bigint refunded,
 coalesce(sum(gp - amt) filter (where o is not null and order_number is not null), 0) amount_diff from j group by 1
