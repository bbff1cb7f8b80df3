with shipped as (
    select order_id, min(user_id) as user_id, min(created_at) as order_created_at,
           min(shipped_at) as shipped_at, min(delivered_at) as delivered_at
    from shop_orders
    where user_id is not null and shipped_at is not null
    group by order_id
), sold as (
    select order_id, count() as items, count(sale_price) as priced, fsum(sale_price) as gross,
           fsum(sale_price) filter (status is distinct from 'Returned') as net,
           fsum(sale_price) filter (status = 'Returned') as lost
    from shop_order_items
    group by order_id
)
select order_id, user_id,
       (select min(upper(trim(country, ' '))) from shop_users where id = user_id) as country,
       order_created_at, shipped_at, delivered_at,
       ifnull(items, 0) as total_itens,
       round(ifnull(gross, 0), 2) as receita_bruta,
       round(ifnull(net, 0), 2) as receita_liquida,
       round(ifnull(lost, 0), 2) as perda_devolucoes,
       round(100 * gross / priced) / 100 as ticket_medio,
       shipped_at::date - order_created_at::date as dias_para_envio,
       delivered_at::date - order_created_at::date as dias_para_entrega,
       ifnull(dias_para_envio > 3, false) as envio_atrasado
from shipped left join sold using (order_id)
