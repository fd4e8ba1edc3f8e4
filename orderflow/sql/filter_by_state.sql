SELECT partition, "offset", key, ts, order_id, state FROM accepted_orders WHERE state = 'CREATED'
