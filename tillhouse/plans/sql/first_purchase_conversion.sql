with accounts as (
    select min(created_at)::date as signed_up,
           (select min(o.created_at)::date from shop_orders o where o.user_id = id) as first_order,
           unnest([7, 30, 90, 365]) as horizon
    from shop_users
    where id is not null
    group by id
)
select date_trunc('month', signed_up)::date as signup_month,
       horizon::bigint as horizon_days,
       count() as eligible,
       count() filter (first_order - signed_up <= horizon) as converted,
       100 * converted / eligible as conversion_pct
from accounts
where signed_up + horizon < date '2025-07-01'
group by 1, 2
