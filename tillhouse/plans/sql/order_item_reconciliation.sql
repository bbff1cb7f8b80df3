with claimed as (
    select order_id,
           count() as n,
           max(num_of_item) as stated_items,
           bool_or(times <> list_sort(times)) as disordered
    from (
        select *, [t for t in [created_at, shipped_at, delivered_at, returned_at] if t is not null] as times
        from shop_orders
    )
    group by all
), sold as (
    select order_id, count() as n from shop_order_items group by all
), owners as (
    select order_id, count(distinct user_id) as n
    from (select order_id, user_id from shop_orders union select order_id, user_id from shop_order_items)
    where order_id is not null
    group by all
)
select order_id,
       ifnull(claimed.n, 0) as order_rows,
       ifnull(sold.n, 0) as item_rows,
       stated_items,
       ifnull(stated_items <> sold.n, false) as count_differs,
       owners.n > 1 as user_differs,
       ifnull(disordered, false) as times_disordered
from owners left join claimed using (order_id) left join sold using (order_id)
where order_rows <> 1 or item_rows = 0 or count_differs or user_differs or times_disordered
