with repeats as (
    select id, sum(copies)::bigint as source_rows, count() > 1 as conflicting
    from (select *, count() as copies from shop_users group by all)
    group by id
)
from shop_users join repeats using (id)
qualify 1 = row_number() over (
    partition by id
    order by created_at desc nulls last, email, first_name, last_name, age, gender, country, state, city, postal_code
)
