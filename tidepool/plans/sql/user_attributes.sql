select distinct_id, install_date, platform, country,
 case when mediasource is null then 'Unknown' else coalesce(map_extract(map {'adjoe':'Adjoe','fetch':'Fetch','prodege':'Prodege','kashkick':'Kashkick','freecash':'FreeCash','mega fortuna':'MegaF','exmoo':'Exmo','tyrads':'Tyrads','benjamin':'Benjamin','torox':'Torox','brown boots':'Brownboots','vybs':'VYBS','cashcow':'Cashcow','taurusx':'Taurus','mistplay':'Mistplay'}, mediasource)[1], mediasource) end source_network,
 device_id, idfa, gaid from installs
