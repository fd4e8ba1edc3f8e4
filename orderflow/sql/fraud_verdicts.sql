SELECT partition, "offset", key, ts, 'FraudService' AS analysed_from, order_id, NOT is_fraud AS pass
FROM accepted_orders WHERE state = 'CREATED'
