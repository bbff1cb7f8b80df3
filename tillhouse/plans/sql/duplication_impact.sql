from (
    values
        ('order_items (correto)',
         (select count(distinct order_id) from shop_order_items),
         (select round(fsum(sale_price), 2) from shop_order_items)),
        ('orders (incorreto para receita)', (select count(distinct order_id) from shop_orders), null)
) sources(fonte, pedidos_unicos, receita_total)
