with items as (
    select order_id, user_id, if(status = 'Returned', 0, round(sale_price * 100)) as cents
    from shop_order_items
    where order_id is not null and user_id is not null
), base as (
    select cents
    from items i
    left join shop_orders o on o.order_id = i.order_id and o.user_id is not null
    left join shop_users u on u.id = i.user_id
), buyers as (
    select o.user_id as id, round(100 * fsum(if(i.status in ('Returned', 'Cancelled'), 0, sale_price))) as cents
    from shop_orders o join shop_order_items i using (order_id)
    group by o.user_id
), countries as (
    select round(100 * fsum(if(i.status = 'Returned', 0, sale_price))) as cents
    from shop_users u join shop_orders o on o.user_id = u.id left join shop_order_items i using (order_id)
    where o.shipped_at is not null and country is not null
    group by upper(trim(country, ' '))
)
select 'users_clean' as table_name, 'silver' as layer, count(id) as row_count, null::double as net_revenue
from shop_users
union all select 'orders_clean_sla', 'silver', count(user_id), null from shop_orders
union all select 'order_items_clean', 'silver', count(), sum(cents) / 100 from items
union all select 'silver_orders_full', 'silver', count(), sum(cents) / 100 from base
union all select 'fct_sales_performance', 'gold', count(), sum(cents) / 100 from countries
union all select 'dim_customers_gold', 'gold', count(), sum(ifnull(cents, 0)) / 100
from shop_users left join buyers using (id)
