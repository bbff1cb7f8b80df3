with spans as (
    select min(created_at)::date as opened, if(min(shipped_at) < opened, opened, min(shipped_at)::date) as closed
    from shop_orders
    group by order_id
    having opened < date '2025-07-01' and not bool_or(status = 'Cancelled')
), days as (
    select unnest(generate_series(min(opened), date '2025-06-30', interval 1 day))::date as day from spans
)
select day,
       count() filter (opened = day) as created,
       count() filter (closed = day) as shipped,
       count() filter (ifnull(closed > day, true)) as backlog,
       count() filter (ifnull(closed > day, true) and day - opened > 3) as overdue
from days join spans on opened <= day
group by day
