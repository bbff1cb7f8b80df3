from shop_order_items
select id as item_id,
       * exclude (id) replace (round(sale_price, 2) as sale_price),
       status is not distinct from 'Returned' as foi_devolvido,
       if(foi_devolvido, 0, round(sale_price, 2)) as receita_liquida
where order_id is not null and user_id is not null
