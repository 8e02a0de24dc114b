SELECT * FROM $order_timedeltas_all WHERE order_status = 'delivered'
