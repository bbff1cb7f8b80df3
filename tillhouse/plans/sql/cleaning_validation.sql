from (select age, trim(country, ' ') as trimmed from shop_users)
select count() as total_registros,
       count() - count(age) as nulos_age_antes,
       count() filter (trimmed <> upper(trimmed)) as pais_nao_padronizado_antes,
       count() filter (age is null or age = 0) as substituidos_por_zero,
       count() filter (age is null or age < 18) as sem_faixa_etaria
