from shop_users
select min(age) as idade_minima,
       max(age) as idade_maxima,
       sum(age) / count(age) as idade_media,
       count() filter (age not between 0 and 120) as idades_invalidas
