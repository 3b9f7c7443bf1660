with v as (select install_version, count(*) users from installs where install_version is not null group by 1),
b as (select max(install_version) best from v where users > 10000)
select 'install_version' facet, printf('%.3f', install_version) value, users, coalesce(install_version = (select best from b), false) is_default from v
union all select 'mediasource', mediasource, count(*), false from installs where mediasource is not null group by mediasource
