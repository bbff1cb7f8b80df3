with tickets as (
    select date_trunc('month', min(created_at))::date as month, count() as items, fsum(sale_price) as gross,
           fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)) as net
    from shop_order_items
    where order_id is not null and sale_price is not null
    group by order_id
)
select month,
       count() as order_count,
       sum(items)::bigint as item_count,
       fsum(gross) / sum(items) as mean_item_price,
       avg(gross) as mean_gross_ticket,
       avg(net) as mean_net_ticket,
       median(gross) as median_gross_ticket
from tickets
group by month
