from shop_orders
select user_id, date '2025-07-01' - max(created_at)::date as dias_inativo, count() as total_pedidos
where user_id is not null
group by user_id
