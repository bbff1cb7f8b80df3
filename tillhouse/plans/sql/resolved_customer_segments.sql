with recursive details as (
    select id, nullif(lower(trim(columns(['email', 'first_name', 'last_name', 'postal_code']), ' ')), '')
    from shop_users
    where id is not null
), links as (
    select a.id, b.id as other from details a join details b using (email)
    union
    select a.id, b.id from details a join details b using (first_name, last_name, postal_code)
), reached(user_id, id) as (
    select id, id from details
    union
    select user_id, other from reached join links using (id)
), people as (
    select user_id, min(id) as customer_id, count() as accounts from reached group by user_id
), placed as (
    select customer_id, accounts, order_id, max(created_at) as last_at
    from people left join shop_orders using (user_id)
    group by all
)
select customer_id, accounts,
       count(distinct order_id) as order_count,
       max(last_at) as last_order_at,
       round(ifnull(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 0), 2) as net_revenue,
       case when last_order_at is null then 'Sem compra'
            when last_order_at < date '2025-07-01' - 90 then 'Churn'
            when last_order_at < date '2025-07-01' - 30 then 'Em risco' else 'Ativo' end as segmento_recencia,
       case order_count when 0 then 'Sem compra' when 1 then 'Compra unica' when 2 then 'Ocasional'
            when 3 then 'Recorrente' when 4 then 'Recorrente' else 'Muito recorrente' end as segmento_frequencia,
       case when net_revenue = 0 then 'Sem compra' when net_revenue < 50 then 'Baixo valor'
            when net_revenue < 200 then 'Medio valor' when net_revenue < 500 then 'Alto valor'
            else 'Premium' end as segmento_valor
from placed left join shop_order_items using (order_id)
group by customer_id, accounts
