with ev as (select distinct * from game_events),
users as (select * from installs where install_date < date '2026-02-01'),
ud as (
  select e.distinct_id, (e.date - u.install_date) as k,
    sum(coalesce(case when e.mp_event_name='purchase_successful' and e.price_original is distinct from 0.01 and e.currency is distinct from 'UAH' then e.price_usd end,0)
      + coalesce(case when e.mp_event_name='rewarded_video_revenue_from_impression_data' then e.revenue end,0)) as amount,
    bool_or(e.mp_event_name='purchase_successful' and e.price_original is distinct from 0.01 and e.currency is distinct from 'UAH' and e.price_usd is not null) as paid
  from ev e join users u using (distinct_id) where e.date >= u.install_date group by 1,2),
fp as (select distinct_id, min(case when paid then k end) as fk from ud group by 1),
hz as (select unnest([0,1,3,7,14,21,30,45,60,75,90,120,150,180,210,240,270,300,330,360]) as horizon),
sp as (select date as install_date, platform, country, mediasource, campaign_name, sum(coalesce(cost,0)) as cost from (select distinct * from campaign_spend) where date < date '2026-02-01' group by all),
g as (select install_date, platform, country, mediasource, campaign_name, count(*) as installs from users group by all),
grp as (select coalesce(g.install_date, sp.install_date) install_date, coalesce(g.platform, sp.platform) platform, coalesce(g.country, sp.country) country,
   coalesce(g.mediasource, sp.mediasource) mediasource, coalesce(g.campaign_name, sp.campaign_name) campaign_name, coalesce(installs,0) installs, coalesce(cost,0) cost
   from g full join sp on g.install_date=sp.install_date and g.platform is not distinct from sp.platform and g.country is not distinct from sp.country
   and g.mediasource is not distinct from sp.mediasource and g.campaign_name is not distinct from sp.campaign_name),
m as (select u.install_date, u.platform, u.country, u.mediasource, u.campaign_name, h.horizon,
   sum(case when ud.k <= h.horizon then ud.amount else 0 end) revenue,
   count(distinct case when fp.fk <= h.horizon then u.distinct_id end) payers,
   count(distinct case when ud.k = h.horizon then u.distinct_id end) retained,
   count(distinct case when ud.k = h.horizon and fp.fk is not null then u.distinct_id end) retained_payers
  from users u join ud using (distinct_id) join fp using (distinct_id) cross join hz h group by all),
cube as (select grp.install_date, grp.platform, grp.country, grp.mediasource, grp.campaign_name, hz.horizon::int horizon, grp.installs::bigint installs, grp.cost,
  coalesce(m.revenue,0.0) revenue, coalesce(m.payers,0)::bigint payers, coalesce(m.retained,0)::bigint retained, coalesce(m.retained_payers,0)::bigint retained_payers
  from grp cross join hz left join m on m.install_date=grp.install_date and m.platform is not distinct from grp.platform and m.country is not distinct from grp.country
  and m.mediasource is not distinct from grp.mediasource and m.campaign_name is not distinct from grp.campaign_name and m.horizon=hz.horizon)
select campaign_name, horizon, sum(cost) cost, sum(payers)::bigint payers, case when sum(payers)=0 then null else sum(cost)/sum(payers) end cpa from cube group by all
