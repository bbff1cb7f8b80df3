select *, null::timestamp as updated_at from shop_orders anti join order_updates using (order_id)
union all by name
select * exclude (update_id)
from order_updates
qualify row_number() over (partition by order_id order by updated_at desc, update_id desc) = 1
