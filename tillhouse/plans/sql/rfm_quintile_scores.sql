with spent as (
    select user_id, round(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 2) as net
    from shop_order_items
    group by user_id
), customers as (
    select user_id,
           date '2025-07-01' - max(created_at)::date as days_inactive,
           count(distinct order_id) as order_count,
           ifnull(max(net), 0) as net_revenue
    from shop_orders left join spent using (user_id)
    where user_id is not null and created_at is not null
    group by user_id
)
select *,
       1 + 5 * (rank() over (order by days_inactive desc) - 1) // count(*) over () as recency_score,
       1 + 5 * (rank() over (order by order_count) - 1) // count(*) over () as frequency_score,
       1 + 5 * (rank() over (order by net_revenue) - 1) // count(*) over () as value_score
from customers
