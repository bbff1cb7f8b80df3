with homes as (
    select id as user_id, min(upper(trim(country, ' '))) as country from shop_users group by id
), timed as (
    select min(user_id) as user_id,
           date_trunc('month', min(created_at))::date as month,
           min(shipped_at)::date - min(created_at)::date as to_ship,
           min(delivered_at)::date - min(created_at)::date as to_deliver
    from shop_orders
    group by order_id
), listed as (
    select country, month, count() as n, count(to_deliver) as m, count() filter (to_ship > 3) as late,
           list(to_ship order by to_ship) as ships, list(to_deliver order by to_deliver nulls last) as deliveries
    from timed left join homes using (user_id)
    where to_ship is not null
    group by all
)
select country, month, n as shipped_orders, 100 * late / n as late_pct,
       ships[(n + 1) // 2] as ship_p50, ships[(9 * n + 9) // 10] as ship_p90,
       deliveries[(m + 1) // 2] as delivery_p50, deliveries[(9 * m + 9) // 10] as delivery_p90
from listed
