from shop_order_items
select user_id, round(ifnull(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 0), 2) as net_revenue
where user_id is not null
group by user_id
