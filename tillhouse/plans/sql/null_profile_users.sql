from shop_users
select count() as total_usuarios,
       count() - count(id) as nulos_id,
       count() - count(email) as nulos_email,
       count() - count(age) as nulos_age,
       count() - count(country) as nulos_country,
       count() - count(gender) as nulos_gender,
       count() - count(created_at) as nulos_created_at,
       round(1000 * count(email) / nullif(count(), 0)) / 10 as pct_completude_email
