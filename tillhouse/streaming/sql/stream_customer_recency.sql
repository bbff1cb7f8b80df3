from shop_orders
select user_id,
       count(distinct order_id) as total_pedidos,
       min(created_at) as primeira_compra_at,
       max(created_at) as ultima_compra_at,
       case when ultima_compra_at is null then 'Sem compra'
            when ultima_compra_at < date '2025-07-01' - 90 then 'Churn'
            when ultima_compra_at < date '2025-07-01' - 30 then 'Em risco' else 'Ativo' end as segmento_recencia,
       case total_pedidos when 1 then 'Compra unica' when 2 then 'Ocasional'
            when 3 then 'Recorrente' when 4 then 'Recorrente' else 'Muito recorrente' end as segmento_frequencia
where user_id is not null
group by user_id
