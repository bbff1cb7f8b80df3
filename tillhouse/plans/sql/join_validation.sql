with lines as (
    select i.order_id, i.user_id, country,
           round(sale_price * 100) as cents,
           if(i.status = 'Returned', 0, cents) as kept,
           o.shipped_at::date - o.created_at::date as to_ship,
           o.delivered_at::date - o.created_at::date as to_deliver
    from shop_order_items i
    left join shop_orders o on o.order_id = i.order_id and o.user_id is not null
    left join shop_users u on u.id = i.user_id
    where i.order_id is not null and i.user_id is not null
)
select count() as total_itens,
       count(distinct order_id) as pedidos_unicos,
       count(distinct user_id) as usuarios_unicos,
       sum(cents) / 100 as receita_bruta_total,
       sum(kept) / 100 as receita_liquida_total,
       (sum(cents) - sum(kept)) / 100 as perda_por_devolucoes,
       count() - count(country) as itens_sem_pais,
       count() filter (to_ship > 3) as envios_atrasados,
       round(10 * sum(to_ship) / count(to_ship)) / 10 as avg_dias_para_envio,
       round(10 * sum(to_deliver) / count(to_deliver)) / 10 as avg_dias_para_entrega
from lines
