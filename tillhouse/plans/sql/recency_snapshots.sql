with visits as (
    select distinct user_id, created_at::date as visit
    from shop_orders
    where user_id is not null and created_at is not null
), dates as (
    select user_id,
           unnest(generate_series(last_day(min(visit)) + 1, date '2025-07-01', interval 1 month))::date as as_of
    from visits
    group by user_id
), states as (
    select d.user_id, as_of, if(as_of - visit > 90, 'Churn', if(as_of - visit > 30, 'Em risco', 'Ativo')) as segment
    from dates d asof join visits v on v.user_id = d.user_id and as_of > visit
), moves as (
    select as_of, lag(segment, 1, 'Sem compra') over (partition by user_id order by as_of) as previous_segment, segment
    from states
)
select *, count() as customers from moves group by all
