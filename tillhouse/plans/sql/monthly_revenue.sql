with lines as (
    select date_trunc('month', i.created_at)::date as mes, o.order_id, o.user_id, sale_price as price,
           i.status in ('Returned', 'Cancelled') as lost,
           datediff('month', min(o.created_at) over (partition by o.user_id), o.created_at) = 0 as in_first_month
    from shop_order_items i left join shop_orders o on o.order_id = i.order_id
    where i.order_id is not null
)
select mes,
       round(fsum(price), 2) as receita_bruta,
       round(fsum(if(lost, 0, price)), 2) as receita_liquida,
       round(fsum(if(lost, price, 0)), 2) as perda_devolucoes,
       count(distinct order_id) as total_pedidos,
       count(distinct user_id) as clientes_ativos,
       count(distinct user_id) filter (in_first_month) as novos_clientes
from lines
group by mes
