SELECT row_number() OVER (ORDER BY seq) - 1 AS holder_id, holder AS name, seq AS open_seq, 0::BIGINT AS contracts
FROM contract_events WHERE op = 'open'
