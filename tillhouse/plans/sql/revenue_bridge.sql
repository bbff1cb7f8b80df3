with weighed as (
    select date_trunc('month', created_at)::date as month,
           status,
           ifnull(round(sale_price * 100), 0) as cents,
           if(order_id is null or user_id is null, 0,
              greatest(1, (select count(o.user_id) from shop_orders o where o.order_id = i.order_id))
              * greatest(1, (select count() from shop_users u where u.id = i.user_id))) as weight
    from shop_order_items i
)
select month,
       sum(cents) / 100 as raw_gross,
       sum(if(weight = 0, cents, 0)) / 100 as dropped,
       sum(if(weight > 0, cents * (weight - 1), 0)) / 100 as duplicated,
       sum(cents * weight) / 100 as silver_gross,
       sum(if(status = 'Returned', cents * weight, 0)) / 100 as returned,
       sum(if(status = 'Cancelled', cents * weight, 0)) / 100 as cancelled,
       round(silver_gross - returned, 2) as silver_net,
       round(silver_gross - returned - cancelled, 2) as strict_net
from weighed
group by month
