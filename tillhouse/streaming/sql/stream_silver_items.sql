with newest as (
    from item_updates qualify row_number() over (partition by id order by updated_at desc, update_id desc) = 1
)
select id as item_id, order_id, user_id, product_id, status, round(sale_price, 2) as sale_price,
       created_at, returned_at,
       status is not distinct from 'Returned' as foi_devolvido,
       if(foi_devolvido, 0, round(sale_price, 2)) as receita_liquida,
       updated_at
from newest
where id is not null and order_id is not null and user_id is not null
