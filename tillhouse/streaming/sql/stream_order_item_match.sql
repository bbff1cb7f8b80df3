select i.id as item_id, i.order_id, i.user_id, sale_price, i.created_at as item_created_at,
       o.status as order_status, o.created_at as order_created_at
from shop_order_items i
left join shop_orders o
    on o.order_id = i.order_id and o.user_id is not null
    and o.created_at between i.created_at - interval 72 hour and i.created_at
where i.order_id is not null and i.user_id is not null and i.created_at is not null
