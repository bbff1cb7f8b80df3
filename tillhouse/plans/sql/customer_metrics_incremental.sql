with placed as (
    from shop_orders anti join order_updates using (order_id)
    union all by name
    from order_updates qualify row_number() over (partition by order_id order by updated_at desc, update_id desc) = 1
), sold as (
    from shop_order_items anti join item_updates using (id)
    union all by name
    from item_updates
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc, update_id desc) = 1
), owned as (
    select user_id, order_id, max(created_at) as last_at from placed where user_id is not null group by all
)
select owned.user_id,
       count(distinct order_id) as order_count,
       max(last_at) as last_order_at,
       date '2025-08-01' - max(last_at)::date as days_inactive,
       round(ifnull(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 0), 2) as net_revenue
from owned left join sold using (order_id)
group by owned.user_id
