with user_checks as (
    select count() as total_rows,
           count() - count(id) as null_id,
           count() - count(email) as null_email,
           count() - count(age) as null_age,
           count() - count(country) as null_country,
           count() - count(gender) as null_gender,
           count() - count(created_at) as null_created_at,
           count() - count(distinct id) as repeated_id,
           count(email) - count(distinct lower(trim(email, ' '))) as repeated_email,
           count() filter (age not between 0 and 120) as invalid_age,
           count() filter (country <> upper(trim(country, ' '))) as unclean_country
    from shop_users
), order_checks as (
    select count() as total_rows,
           count() - count(user_id) as null_user_id,
           count() - count(created_at) as null_created_at,
           count() - count(shipped_at) as null_shipped_at,
           count() - count(delivered_at) as null_delivered_at,
           count() - count(distinct order_id) as repeated_order_id,
           count() filter (status not in ('Processing', 'Shipped', 'Complete', 'Returned', 'Cancelled'))
               as unknown_status,
           (select count() from shop_orders o anti join shop_users u on u.id = o.user_id) as orphan_user
    from shop_orders
), item_checks as (
    select count() as total_rows,
           count() - count(order_id) as null_order_id,
           count() - count(user_id) as null_user_id,
           count() - count(sale_price) as null_sale_price,
           (select count() from shop_order_items anti join shop_orders using (order_id)) as orphan_order,
           (select count() from shop_order_items i anti join shop_users u on u.id = i.user_id) as orphan_user
    from shop_order_items
), checks as (
    select 'shop_users' as table_name, * from user_checks
    union all by name select 'shop_orders' as table_name, * from order_checks
    union all by name select 'shop_order_items' as table_name, * from item_checks
)
select table_name, check_name, total_rows, failing_rows, failing_rows = 0 as passed
from (unpivot checks on columns(* exclude (table_name, total_rows)) into name check_name value failing_rows)
