with lines as (
    select o.*, sale_price as price, i.status in ('Returned', 'Cancelled') as lost
    from shop_orders o left join shop_order_items i using (order_id)
)
select user_id,
       count(distinct order_id) as total_pedidos,
       count(distinct order_id) filter (status = 'Complete') as pedidos_completos,
       max(created_at) as ultima_compra_at,
       min(created_at) as primeira_compra_at,
       date '2025-07-01' - max(created_at)::date as dias_inativo,
       round(fsum(price), 2) as receita_bruta,
       round(fsum(if(lost, 0, price)), 2) as receita_liquida,
       round(fsum(if(lost, price, 0)), 2) as perda_devolucoes,
       round(100 * fsum(price) / count(price)) / 100 as ticket_medio
from lines
where user_id is not null
group by user_id
