SELECT order_id AS id_key, partition AS src_partition, "offset" AS src_offset, ts, key AS composite_key, state FROM accepted_orders
