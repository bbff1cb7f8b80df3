from shop_users
select country,
       count() as total_usuarios,
       round(10000 * count() / (select count() from shop_users)) / 100 as pct_do_total
group by country
order by total_usuarios desc, country nulls last
limit 20
