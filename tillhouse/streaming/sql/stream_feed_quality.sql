from order_updates
select date_trunc('hour', updated_at) as hour_start,
       count() as received,
       count(distinct update_id) as updates,
       received - updates as redelivered,
       count(distinct update_id) filter (user_id is null) as no_user,
       count(distinct update_id) filter (created_at is null) as no_date,
       count(distinct update_id) filter (status = 'Cancelled') as cancelled,
       count(distinct update_id) filter (status = 'Returned') as returned,
       count(distinct update_id) filter (status not in ('Processing', 'Shipped', 'Complete', 'Returned', 'Cancelled'))
           as unknown_status
group by hour_start
