with bought as (
    select o.user_id as id,
           count(distinct order_id) as orders,
           count(distinct order_id) filter (o.status = 'Complete') as completed,
           min(o.created_at) as first_at,
           max(o.created_at) as last_at,
           date '2025-07-01' - last_at::date as silence,
           round(fsum(sale_price), 2) as gross,
           round(fsum(sale_price) filter (ifnull(i.status, '') not in ('Returned', 'Cancelled')), 2) as net,
           round(fsum(sale_price) filter (i.status in ('Returned', 'Cancelled')), 2) as lost,
           round(100 * fsum(sale_price) / count(sale_price)) / 100 as mean_price
    from shop_orders o left join shop_order_items i using (order_id)
    group by o.user_id
)
select id as user_id, lower(trim(email, ' ')) as email, first_name, last_name, ifnull(age, 0) as age,
       case when age >= 61 then '60+' when age >= 46 then '46-60' when age >= 36 then '36-45'
            when age >= 26 then '26-35' when age >= 18 then '18-25' else 'Nao informado' end as faixa_etaria,
       upper(trim(gender, ' ')) as gender, upper(trim(country, ' ')) as country, upper(trim(state, ' ')) as state,
       city, created_at as user_created_at, year(created_at) as safra_cadastro,
       ifnull(orders, 0) as total_pedidos, ifnull(completed, 0) as pedidos_completos,
       ifnull(silence, 0) as dias_inativo, first_at as primeira_compra_at, last_at as ultima_compra_at,
       ifnull(gross, 0) as receita_bruta, ifnull(net, 0) as receita_liquida,
       ifnull(lost, 0) as perda_devolucoes, ifnull(mean_price, 0) as ticket_medio,
       case when silence > 90 then 'Churn' when silence > 30 then 'Em risco'
            when silence <= 30 then 'Ativo' else 'Sem compra' end as segmento_recencia,
       case ifnull(orders, 0) when 0 then 'Sem compra' when 1 then 'Compra unica' when 2 then 'Ocasional'
            when 3 then 'Recorrente' when 4 then 'Recorrente' else 'Muito recorrente' end as segmento_frequencia,
       case when receita_liquida = 0 then 'Sem compra' when net < 50 then 'Baixo valor'
            when net < 200 then 'Medio valor' when net < 500 then 'Alto valor' else 'Premium' end as segmento_valor,
       date '2025-07-01' - created_at::date as dias_como_cliente
from shop_users left join bought using (id)
