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
)
select user_id, min(id) as customer_id, count() as accounts from reached group by user_id
