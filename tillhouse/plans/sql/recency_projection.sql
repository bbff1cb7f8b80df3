with recursive visits as (
    select distinct user_id, created_at::date as visit
    from shop_orders
    where user_id is not null and created_at is not null
), dates as (
    select user_id, unnest(generate_series(date '2024-07-01', date '2025-07-01', interval 1 month))::date as as_of
    from (select distinct user_id from visits)
), states as (
    select d.user_id, as_of, if(as_of - visit > 90, 'Churn', if(as_of - visit > 30, 'Em risco', 'Ativo')) as segment
    from dates d asof join visits v on v.user_id = d.user_id and as_of > visit
), moves as (
    select segment, lead(segment) over (partition by user_id order by as_of) as target
    from states
    qualify target is not null
), segments(segment) as (
    values ('Ativo'), ('Em risco'), ('Churn')
), rates as (
    select segment, ifnull(target, segment) as target, count() / sum(count()) over (partition by segment) as rate
    from segments left join moves using (segment)
    group by 1, 2
    union all
    select segment, segment, 0 from segments
), projection(months_ahead, segment, expected_customers) as (
    select 0::bigint, segment, (count() filter (as_of = date '2025-07-01'))::double
    from segments left join states using (segment)
    group by segment
    union all
    select months_ahead + 1, target, sum(expected_customers * rate)
    from projection join rates using (segment)
    where months_ahead < 12
    group by 1, 2
)
from projection
