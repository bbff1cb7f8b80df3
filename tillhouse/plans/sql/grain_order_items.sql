from shop_order_items
select order_id, count() as frequencia
group by all
order by frequencia desc, order_id nulls last
limit 10
