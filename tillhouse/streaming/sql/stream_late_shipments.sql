with newest as (
    select *, max(updated_at) over () as today
    from order_updates
    qualify row_number() over (partition by order_id order by updated_at desc, update_id desc) = 1
)
select order_id, user_id, created_at, shipped_at,
       ifnull(shipped_at, today)::date - created_at::date as days_waited,
       if(shipped_at is null, 'overdue', 'shipped_late') as breach
from newest
where days_waited > 3 and (shipped_at is not null or status = 'Processing')
