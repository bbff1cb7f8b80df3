from shop_orders where user_id is not null
