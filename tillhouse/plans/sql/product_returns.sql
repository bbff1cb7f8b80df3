from shop_order_items
select product_id,
       count() as units,
       count(distinct user_id) as buyers,
       count() filter (status = 'Returned') as returned_units,
       ifnull(fsum(sale_price), 0) as gross_revenue,
       ifnull(fsum(sale_price) filter (status = 'Returned'), 0) as returned_value,
       100 * returned_units / units as return_pct,
       avg(returned_at::date - delivered_at::date) filter (status = 'Returned') as mean_days_to_return
group by product_id
