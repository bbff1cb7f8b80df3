with buyers as (
    select user_id, round(100 * fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price))) as cents
    from shop_order_items
    where user_id is not null
    group by user_id
)
select user_id,
       cents / 100 as net_revenue,
       row_number() over best_first as revenue_rank,
       100 * sum(cents) over best_first / sum(cents) over () as cumulative_pct,
       1 + 10 * (row_number() over best_first - 1) // count(*) over () as decile
from buyers
where cents > 0
window best_first as (order by cents desc, user_id)
