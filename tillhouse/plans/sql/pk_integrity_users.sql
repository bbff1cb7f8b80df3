from (select count() as total_linhas, count(distinct id) as ids_unicos from shop_users)
select *,
       total_linhas - ids_unicos as linhas_duplicadas,
       round(10000 * ids_unicos / nullif(total_linhas, 0)) / 100 as pct_integridade
