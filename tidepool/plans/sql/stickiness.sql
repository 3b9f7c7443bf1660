with a as (select count(distinct distinct_id) filter (where date = date '2026-01-31') dau,
  count(distinct distinct_id) filter (where date between date '2026-01-02' and date '2026-01-31') mau from game_events)
select dau, mau, case when mau=0 then null else dau/mau end stickiness from a
