SELECT partition, "offset", key, ts, order_id, quantity, 'FINISHED' AS state FROM accepted_orders WHERE state = 'VALIDATED'
