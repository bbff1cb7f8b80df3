with priced as (
    select id as item_id, order_id, product_id, round(sale_price * 100) as cents from shop_order_items
), usual_prices as (
    select product_id, cents as usual
    from priced
    where cents > 0
    group by product_id, cents
    qualify row_number() over (partition by product_id order by count() desc, cents) = 1
)
select item_id, order_id, product_id, cents / 100 as sale_price, usual / 100 as usual_price,
       case when cents <= 0 then 'not_positive'
            when cents / usual >= 5 then 'too_high' when usual / cents >= 5 then 'too_low' end as reason
from priced left join usual_prices using (product_id)
where reason is not null
