with newest as (
    from item_updates
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc, update_id desc) = 1
), sides as (
    select true as was, * from shop_order_items
    union all by name select false as was, * from shop_order_items anti join newest using (id)
    union all by name select false as was, * from newest
), lines as (
    select was, date_trunc('month', created_at)::date as month, ifnull(sale_price, 0) as price,
           if(status in ('Returned', 'Cancelled'), 0, price) as kept
    from sides
    where order_id is not null
)
select month,
       count() filter (was) as old_item_count,
       round(fsum(if(was, price, 0)), 2) as old_gross,
       round(fsum(if(was, kept, 0)), 2) as old_net,
       count() filter (not was) as item_count,
       round(fsum(if(was, 0, price)), 2) as gross,
       round(fsum(if(was, 0, kept)), 2) as net
from lines
group by month
