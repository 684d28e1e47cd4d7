SELECT gid AS order_gid,
       payload ->> '$.name' AS order_name,
       timezone('UTC', (payload ->> '$.createdAt')::TIMESTAMPTZ) AS created_at,
       timezone('UTC', (payload ->> '$.processedAt')::TIMESTAMPTZ) AS processed_at,
       timezone('UTC', (payload ->> '$.updatedAt')::TIMESTAMPTZ) AS updated_at,
       payload ->> '$.currencyCode' AS currency,
       CAST(payload ->> '$.totalPriceSet.shopMoney.amount' AS DECIMAL(12, 2)) AS total_amount,
       CAST(payload ->> '$.subtotalPriceSet.shopMoney.amount' AS DECIMAL(12, 2)) AS subtotal_amount,
       payload ->> '$.customer.id' AS customer_gid
FROM raw_orders
