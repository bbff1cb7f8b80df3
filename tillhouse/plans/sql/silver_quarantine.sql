select 'shop_order_items' as table_name, if(order_id is null, 'null_order_id', 'null_user_id') as reason,
       id as item_id, order_id, user_id, null::varchar as email, sale_price, created_at
from shop_order_items
where order_id is null or user_id is null
union all
select 'shop_orders', 'null_user_id', null, order_id, null, null, null, created_at
from shop_orders
where user_id is null
union all
select 'shop_users', 'null_id', null, null, null, email, null, created_at
from shop_users
where id is null
