with homes as (
    select id as user_id, min(upper(trim(country, ' '))) as country from shop_users group by id
)
select created_at::date as day, country,
       count() as item_count,
       ifnull(fsum(sale_price), 0) as gross_revenue,
       ifnull(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 0) as net_revenue,
       ifnull(fsum(if(status in ('Returned', 'Cancelled'), sale_price, 0)), 0) as lost_revenue
from shop_order_items left join homes using (user_id)
where order_id is not null and created_at is not null
group by all
