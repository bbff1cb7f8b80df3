with people as (
    select id as user_id, lower(trim(email, ' ')) as email, upper(trim(country, ' ')) as country,
           upper(trim(state, ' ')) as state, city, ifnull(age, 0) as age, gender,
           case when age >= 61 then '60+' when age >= 46 then '46–60' when age >= 36 then '36–45'
                when age >= 26 then '26–35' when age >= 18 then '18–25' else 'Não informado' end as faixa_etaria,
           year(created_at) as safra_cadastro, created_at as user_created_at
    from shop_users
), placed as (
    select order_id, status as order_status, num_of_item,
           created_at as order_created_at, shipped_at, delivered_at, returned_at,
           shipped_at::date - created_at::date as dias_para_envio,
           delivered_at::date - created_at::date as dias_para_entrega,
           ifnull(dias_para_envio > 3, false) as envio_atrasado
    from shop_orders
    where user_id is not null
)
select id as item_id, order_id, user_id, product_id,
       people.* exclude (user_id),
       placed.* exclude (order_id),
       status as item_status,
       round(sale_price, 2) as sale_price,
       if(status = 'Returned', 0, round(sale_price, 2)) as receita_liquida,
       status is not distinct from 'Returned' as foi_devolvido
from shop_order_items left join placed using (order_id) left join people using (user_id)
where order_id is not null and user_id is not null
