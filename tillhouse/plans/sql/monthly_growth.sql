with lines as (
    select date_trunc('month', i.created_at)::date as mes, o.order_id, o.user_id, sale_price as price,
           i.status in ('Returned', 'Cancelled') as lost,
           datediff('month', min(o.created_at) over (partition by o.user_id), o.created_at) = 0 as in_first_month
    from shop_order_items i left join shop_orders o on o.order_id = i.order_id
    where i.order_id is not null
), months as (
    select mes,
           round(100 * fsum(price)) as cents,
           cents / 100 as receita_bruta,
           round(fsum(if(lost, 0, price)), 2) as receita_liquida,
           round(fsum(if(lost, price, 0)), 2) as perda_devolucoes,
           count(distinct order_id) as total_pedidos,
           count(distinct user_id) as clientes_ativos,
           count(distinct user_id) filter (in_first_month) as novos_clientes
    from lines
    group by mes
)
select * exclude (cents),
       lag(cents) over timeline / 100 as receita_mes_anterior,
       round(1000 * (cents - lag(cents) over timeline) / nullif(lag(cents) over timeline, 0)) / 10 as variacao_mom_pct,
       lag(cents, 12) over timeline / 100 as receita_ano_anterior,
       round(1000 * (cents - lag(cents, 12) over timeline) / nullif(lag(cents, 12) over timeline, 0)) / 10
           as variacao_yoy_pct,
       round(avg(cents) over (timeline rows 2 preceding)) / 100 as media_movel_3m
from months
window timeline as (order by mes nulls first)
