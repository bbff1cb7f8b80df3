from (select id, count() as ocorrencias from shop_users group by all)
where ocorrencias >= 2
order by ocorrencias desc, id nulls last
limit 20
