from shop_orders
select order_id, count() as frequencia
group by all
order by frequencia desc, order_id
limit 10
