with visits as (
    select distinct user_id, created_at::date as visit
    from shop_orders
    where user_id is not null and created_at < date '2025-07-01'
), days as (
    select user_id, unnest(generate_series(min(visit), date '2025-06-30', interval 1 day))::date as day
    from visits
    group by user_id
)
select day,
       count() filter (day = visit) as ordering,
       count() filter (day - visit <= 30) as active,
       count() filter (day - visit between 31 and 90) as at_risk,
       count() filter (day - visit > 90) as churned
from days d asof join visits v on v.user_id = d.user_id and day >= visit
group by day
