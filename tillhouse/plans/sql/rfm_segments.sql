with lines as (
    select o.*, sale_price as price, i.status in ('Returned', 'Cancelled') as lost
    from shop_orders o left join shop_order_items i using (order_id)
), metrics as (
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
)
select *,
       case when dias_inativo > 90 then 'Churn' when dias_inativo > 30 then 'Em risco'
            when dias_inativo <= 30 then 'Ativo' else 'Sem compra' end as segmento_recencia,
       case total_pedidos when 1 then 'Compra unica' when 2 then 'Ocasional'
            when 3 then 'Recorrente' when 4 then 'Recorrente' else 'Muito recorrente' end as segmento_frequencia,
       case when ifnull(receita_liquida, 0) = 0 then 'Sem compra' when receita_liquida < 50 then 'Baixo valor'
            when receita_liquida < 200 then 'Medio valor' when receita_liquida < 500 then 'Alto valor'
            else 'Premium' end as segmento_valor
from metrics
