with visits as (
    select distinct user_id, created_at::date as visit
    from shop_orders
    where user_id is not null and created_at < date '2025-07-01'
), days as (
    select user_id, unnest(generate_series(min(visit), date '2025-06-30', interval 1 day))::date as day
    from visits
    group by user_id
), states as (
    select day, day - visit <= 90 as live, lag(day - visit <= 90) over (partition by d.user_id order by day) as was_live
    from days d asof join visits v on v.user_id = d.user_id and day >= visit
)
select date_trunc('month', day)::date as month,
       count() filter (was_live and dayofmonth(day) = 1) as live_at_start,
       count() filter (was_live is null) as first_time,
       count() filter (live and not was_live) as won_back,
       count() filter (was_live and not live) as lost,
       count() filter (live and day = last_day(day)) as live_at_end,
       100 * lost / nullif(live_at_start, 0) as churn_pct
from states
group by month
