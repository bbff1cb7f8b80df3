with accounts as (
    select lower(trim(email, ' ')) as email, id, created_at,
           exists (from shop_orders o where o.user_id = u.id) as has_ordered
    from shop_users u
    where id is not null
)
select email,
       min(id) as user_id,
       count(distinct id) as accounts,
       min(created_at) as first_signup_at,
       date '2025-07-01' - min(created_at)::date as days_since_signup
from accounts
where email <> ''
group by email
having not bool_or(has_ordered)
