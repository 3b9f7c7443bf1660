select coalesce(mediasource,'Unknown') mediasource, count(*) installs, 100.0*count(*)/(select count(*) from installs) share_pct from installs group by 1
