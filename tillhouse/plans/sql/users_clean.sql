from shop_users
select id as user_id,
       * exclude (id) replace (
           lower(trim(email, ' ')) as email,
           ifnull(age, 0) as age,
           upper(trim(country, ' ')) as country,
           upper(trim(state, ' ')) as state
       ),
       year(created_at) as safra_cadastro,
       case when age >= 61 then '60+' when age >= 46 then '46–60' when age >= 36 then '36–45'
            when age >= 26 then '26–35' when age >= 18 then '18–25' else 'Não informado' end as faixa_etaria
where id is not null
