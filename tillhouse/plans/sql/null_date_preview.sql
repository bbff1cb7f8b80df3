from shop_users
select id, ifnull(age, 0) as age_limpa, year(created_at) as ano_cadastro, created_at as data_cadastro_ts
order by id nulls last, created_at nulls last, age_limpa
limit 10
