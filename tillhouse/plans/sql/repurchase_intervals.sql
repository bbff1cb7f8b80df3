with placed as (
    select user_id, order_id, min(created_at) as created_at
    from shop_orders
    where user_id is not null and created_at is not null
    group by all
)
select *,
       row_number() over history as order_number,
       lag(created_at) over history as previous_order_at,
       created_at::date - previous_order_at::date as days_since_previous,
       ifnull(days_since_previous > 90, false) as won_back
from placed
window history as (partition by user_id order by created_at, order_id)
