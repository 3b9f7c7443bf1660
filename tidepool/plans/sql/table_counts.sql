select 'game_events' table_name, count(*) row_count from game_events union all select 'installs', count(*) from installs
union all select 'campaign_spend', count(*) from campaign_spend union all select 'ad_impressions', count(*) from ad_impressions
union all select 'store_orders', count(*) from store_orders
