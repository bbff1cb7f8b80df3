with known(meant_status) as (
    values ('Processing'), ('Shipped'), ('Complete'), ('Returned'), ('Cancelled')
)
select status, meant_status,
       count() as item_count,
       round(ifnull(fsum(sale_price), 0), 2) as gross_revenue,
       if(meant_status in ('Returned', 'Cancelled') and status <> meant_status, gross_revenue, 0) as overstated_net
from shop_order_items left join known on lower(meant_status) = lower(trim(status, ' '))
group by status, meant_status
