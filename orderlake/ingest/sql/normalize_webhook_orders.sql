-- uses: delivered_orders
SELECT arrival_seq, record ->> '$.id' AS order_gid, doc ->> '$.name' AS order_name,
       doc ->> '$.created_at' AS created_text, doc ->> '$.processed_at' AS processed_text,
       doc ->> '$.updated_at' AS updated_text, doc ->> '$.currency' AS currency,
       doc ->> '$.total_price' AS total_text, doc ->> '$.subtotal_price' AS subtotal_text,
       record ->> '$.customer.id' AS customer_gid, len(items)::INTEGER AS line_count, record AS payload
FROM delivered_orders
WHERE record IS NOT NULL
