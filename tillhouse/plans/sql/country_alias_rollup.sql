with spelled as (
    select country as typed, nullif(upper(trim(country, ' ' || chr(9) || chr(160))), '') as spelling from shop_users
)
select ifnull(known.country, spelling) as country,
       known.alias is not null as mapped,
       count() as user_rows,
       count(distinct typed) as raw_spellings,
       100 * count() / (select count() from shop_users) as pct_of_rows
from spelled left join country_aliases known on known.alias = spelling
group by 1, 2
