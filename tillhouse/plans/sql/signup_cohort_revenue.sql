with members as (
    select id as user_id, year(min(created_at)) as safra_cadastro,
           count(*) over (partition by safra_cadastro) as cohort_size
    from shop_users
    where id is not null and created_at is not null
    group by id
), years as (
    select safra_cadastro, year(created_at) as sales_year, cohort_size, count(distinct user_id) as buyers,
           ifnull(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 0) as net_revenue
    from shop_order_items join members using (user_id)
    where created_at is not null
    group by all
)
select *, sum(net_revenue) over (partition by safra_cadastro order by sales_year) / cohort_size as cumulative_per_member
from years
