with placed as (
    select user_id, order_id, max(created_at) as last_at from shop_orders group by all
), bought as (
    select p.user_id as id,
           date '2025-07-01' - max(last_at)::date as silence,
           count(distinct order_id) as orders,
           round(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 2) as net
    from placed p left join shop_order_items using (order_id)
    group by p.user_id
)
select case when silence > 90 then 'Churn' when silence > 30 then 'Em risco'
            when silence <= 30 then 'Ativo' else 'Sem compra' end as segmento_recencia,
       case ifnull(orders, 0) when 0 then 'Sem compra' when 1 then 'Compra unica' when 2 then 'Ocasional'
            when 3 then 'Recorrente' when 4 then 'Recorrente' else 'Muito recorrente' end as segmento_frequencia,
       case when ifnull(net, 0) = 0 then 'Sem compra' when net < 50 then 'Baixo valor'
            when net < 200 then 'Medio valor' when net < 500 then 'Alto valor' else 'Premium' end as segmento_valor,
       count() as customers,
       100 * count() / (select count(distinct id) from shop_users) as pct_of_customers,
       round(ifnull(fsum(net), 0), 2) as net_revenue
from (select distinct id from shop_users where id is not null) left join bought using (id)
group by 1, 2, 3
