with lines as (
    select upper(trim(country, ' ')) as country, order_id, round(sale_price * 100) as cents,
           if(i.status = 'Returned', 0, cents) as kept,
           o.shipped_at::date - o.created_at::date as to_ship,
           o.delivered_at::date - o.created_at::date as to_deliver
    from shop_users u join shop_orders o on o.user_id = u.id left join shop_order_items i using (order_id)
    where o.shipped_at is not null and u.country is not null
)
select country,
       count(distinct order_id) as total_pedidos,
       round(10 * sum(to_ship) / count(to_ship)) / 10 as avg_dias_envio,
       round(10 * sum(to_deliver) / count(to_deliver)) / 10 as avg_dias_entrega,
       count() filter (to_ship > 3) as envios_atrasados,
       round(1000 * envios_atrasados / count()) / 10 as pct_atraso,
       round(sum(cents) / count(cents)) / 100 as ticket_medio,
       sum(kept) / 100 as receita_liquida_total
from lines
group by country
order by total_pedidos desc, country
limit 20
