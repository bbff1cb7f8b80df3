with spent as (
    select user_id, round(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 2) as net
    from shop_order_items
    group by user_id
)
select user_id,
       date '2025-07-01' - max(created_at)::date as dias_inativo,
       count() as total_pedidos,
       ifnull(max(net), 0) as receita_total,
       if(dias_inativo > 90, 'Churn', if(count() = 1, 'Novo', 'Recorrente')) as status_cliente
from shop_orders left join spent using (user_id)
where user_id is not null
group by user_id
