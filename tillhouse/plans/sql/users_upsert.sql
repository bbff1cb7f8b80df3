with newest as (
    from shop_users anti join user_updates using (id)
    union all by name
    from user_updates qualify row_number() over (partition by id order by updated_at desc, update_id desc) = 1
)
select id as user_id, lower(trim(email, ' ')) as email, first_name, last_name, ifnull(age, 0) as age, gender,
       upper(trim(country, ' ')) as country, upper(trim(state, ' ')) as state, city, postal_code, created_at, updated_at
from newest
where id is not null and deleted is not true
