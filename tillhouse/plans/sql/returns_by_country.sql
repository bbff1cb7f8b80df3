with homes as (
    select id as user_id, min(upper(trim(country, ' '))) as country from shop_users group by id
)
select country,
       count() as item_count,
       count() filter (status = 'Returned') as returned_items,
       count() filter (status = 'Cancelled') as cancelled_items,
       ifnull(fsum(sale_price), 0) as gross_revenue,
       ifnull(fsum(sale_price) filter (status = 'Returned'), 0) as returned_value,
       ifnull(fsum(sale_price) filter (status = 'Cancelled'), 0) as cancelled_value,
       100 * returned_items / item_count as return_pct,
       rank() over (order by returned_items desc) as return_rank
from shop_order_items left join homes using (user_id)
group by country
