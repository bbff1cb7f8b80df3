from (select lower(trim(email, ' ')) as email_normalizado, count() as cadastros from shop_users group by all)
where cadastros >= 2
order by cadastros desc, email_normalizado nulls last
limit 20
