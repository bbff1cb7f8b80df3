with visits as (
    select distinct user_id, date_trunc('month', created_at)::date as month
    from shop_orders
    where user_id is not null and created_at is not null
), chances as (
    select user_id, min(month) as cohort_month,
           unnest(generate_series(min(month), (select max(month) from visits), interval 1 month))::date as month
    from visits
    group by user_id
)
select cohort_month,
       datediff('month', cohort_month, month) as months_since,
       count() as cohort_size,
       count(visits.user_id) as active_customers,
       100 * active_customers / cohort_size as retention_pct
from chances left join visits using (user_id, month)
group by 1, 2
