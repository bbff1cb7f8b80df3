from shop_orders
select order_id, user_id, status as order_status, num_of_item,
       created_at as order_created_at, shipped_at, delivered_at, returned_at,
       shipped_at::date - created_at::date as dias_para_envio,
       delivered_at::date - created_at::date as dias_para_entrega,
       ifnull(dias_para_envio > 3, false) as envio_atrasado
where user_id is not null
