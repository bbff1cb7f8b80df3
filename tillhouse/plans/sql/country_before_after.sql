from shop_users
select country as pais_original, upper(trim(country, ' ')) as pais_padronizado, count() as ocorrencias
group by country
order by ocorrencias desc, country nulls last
limit 20
