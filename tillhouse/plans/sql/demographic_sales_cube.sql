with people as (
    select id as user_id, min(age) as age, min(upper(trim(country, ' '))) as country,
           min(upper(trim(gender, ' '))) as gender
    from shop_users
    group by id
), lines as (
    select *,
           case when age >= 61 then '60+' when age >= 46 then '46-60' when age >= 36 then '36-45'
                when age >= 26 then '26-35' when age >= 18 then '18-25' else 'Nao informado' end as faixa_etaria
    from shop_order_items left join people using (user_id)
)
select grouping(country, faixa_etaria, gender) as subtotal_level, country, faixa_etaria, gender,
       count() as item_count,
       count(distinct user_id) as buyers,
       ifnull(fsum(sale_price), 0) as gross_revenue,
       ifnull(fsum(if(status in ('Returned', 'Cancelled'), 0, sale_price)), 0) as net_revenue
from lines
group by cube (country, faixa_etaria, gender)
having count() > 0
