with buyers as (
    select user_id,
           (select min(upper(trim(country, ' '))) from shop_users u where u.id = user_id) as country,
           round(ifnull(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 0), 2) as net_revenue,
           count(distinct order_id) as order_count
    from shop_order_items
    where user_id is not null
    group by user_id
)
select country,
       row_number() over (partition by country order by net_revenue desc, user_id) as revenue_rank,
       user_id, net_revenue, order_count
from buyers
qualify revenue_rank <= 10
