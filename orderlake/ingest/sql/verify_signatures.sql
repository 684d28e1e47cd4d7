-- uses: delivered_orders
SELECT arrival_seq, event_id, authentic AS hmac_valid, octet_length(body)::INTEGER AS body_bytes FROM delivered_orders
