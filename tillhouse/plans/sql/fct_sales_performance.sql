with lines as (
    select upper(trim(country, ' ')) as country, order_id, sale_price as price,
           if(i.status = 'Returned', 0, price) as kept,
           o.shipped_at::date - o.created_at::date as to_ship,
           o.delivered_at::date - o.created_at::date as to_deliver
    from shop_users u join shop_orders o on o.user_id = u.id left join shop_order_items i using (order_id)
    where o.shipped_at is not null and u.country is not null
)
select country,
       count(distinct order_id) as total_pedidos,
       count() as total_itens,
       round(fsum(price), 2) as receita_bruta,
       round(fsum(kept), 2) as receita_liquida,
       round(fsum(price) - fsum(kept), 2) as perda_devolucoes,
       round(100 * fsum(price) / count(price)) / 100 as ticket_medio,
       round(10 * sum(to_ship) / count(to_ship)) / 10 as avg_dias_envio,
       round(10 * sum(to_deliver) / count(to_deliver)) / 10 as avg_dias_entrega,
       round(1000 * count() filter (to_ship > 3) / count()) / 10 as pct_envio_atrasado
from lines
group by country
