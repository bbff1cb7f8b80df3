from shop_orders anti join shop_users on user_id = id
select count() as pedidos_sem_usuario
