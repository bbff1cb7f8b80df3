with spent as (
    select user_id, round(100 * fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price))) as net
    from shop_order_items
    group by user_id
), customers as (
    select date '2025-07-01' - max(created_at)::date as silence, count() as orders, ifnull(max(net), 0) as cents
    from shop_orders left join spent using (user_id)
    where user_id is not null
    group by user_id
)
select if(silence > 90, 'Churn', if(orders = 1, 'Novo', 'Recorrente')) as status_cliente,
       count() as total_clientes,
       round(1000 * count() / (select count() from customers)) / 10 as pct_da_base,
       sum(cents) / 100 as receita_gerada,
       round(sum(cents) / count()) / 100 as receita_media_por_cliente,
       round(sum(silence) / count(silence)) as avg_dias_inativo,
       round(10 * sum(orders) / count()) / 10 as avg_pedidos
from customers
group by status_cliente
