with sold as (
    select (select min(upper(trim(country, ' '))) from shop_users u where u.id = user_id) as country,
           date_trunc('month', created_at)::date as month, sale_price
    from shop_order_items
    where order_id is not null and created_at is not null
), calendar as (
    select country, unnest(generate_series(min(month), (select max(month) from sold), interval 1 month))::date as month
    from sold
    group by country
), months as (
    select country, month, round(100 * ifnull(fsum(sale_price), 0)) as cents
    from (from sold union all by name from calendar)
    group by all
)
select country, month,
       cents / 100 as gross_revenue,
       100 * (cents - lag(cents) over timeline) / nullif(lag(cents) over timeline, 0) as mom_pct,
       100 * (cents - lag(cents, 12) over timeline) / nullif(lag(cents, 12) over timeline, 0) as yoy_pct,
       avg(cents) over (timeline rows 2 preceding) / 100 as moving_mean_3m
from months
window timeline as (partition by country order by month)
