from shop_orders
select count() as total_pedidos,
       count() - count(user_id) as pedidos_sem_usuario,
       count() - count(created_at) as pedidos_sem_data,
       count() - count(shipped_at) as pedidos_sem_envio,
       count() - count(delivered_at) as pedidos_sem_entrega,
       count() filter (status = 'Complete') as completos,
       count() filter (status = 'Cancelled') as cancelados,
       count() filter (status = 'Returned') as devolvidos,
       count() filter (status = 'Processing') as em_processamento,
       count() filter (status = 'Shipped') as enviados
