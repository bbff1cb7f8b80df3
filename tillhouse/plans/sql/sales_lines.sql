select order_id, o.user_id, o.created_at as order_created_at, o.shipped_at, o.delivered_at,
       o.status as order_status, upper(trim(country, ' ')) as country, sale_price,
       if(i.status = 'Returned', 0, sale_price) as receita_liquida,
       o.shipped_at::date - o.created_at::date as dias_para_envio,
       o.delivered_at::date - o.created_at::date as dias_para_entrega
from (from shop_orders where user_id is not null and shipped_at is not null) o
left join shop_order_items i using (order_id)
left join shop_users u on u.id = o.user_id
