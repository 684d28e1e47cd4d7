-- The pads are the made-up demo secret, filled up to 64 bytes and XORed with 0x36 and 0x5C.
WITH pads AS (
    SELECT [unhex(array_to_string([printf('%02x', xor(ascii('demo-signing-secret'[i]), pad))
                                   FOR i IN range(1, 65)], '')) FOR pad IN [54, 92]] AS pad
), bodies AS (
    SELECT * EXCLUDE (pad) REPLACE (timezone('UTC', received_at) AS received_at),
           signature IS NOT DISTINCT FROM base64(unhex(sha256(pad[2] || unhex(sha256(pad[1] || body))))) AS authentic,
           try_cast(try(decode(body)) AS JSON) AS doc,
           json_extract(doc, '$.line_items[*]') AS items
    FROM webhook_deliveries, pads
)
SELECT *,
       CASE WHEN json_type(doc) = 'OBJECT'
             AND coalesce(json_type(doc, '$.line_items'), 'ARRAY') = 'ARRAY'
             AND len([kind FOR kind IN json_type(doc, '$.line_items[*]') IF kind <> 'OBJECT']) = 0
             AND coalesce(json_type(doc, '$.customer'), 'NULL') IN ('NULL', 'OBJECT')
       THEN to_json({
           id: coalesce(nullif(doc ->> '$.admin_graphql_api_id', ''), 'gid://shopify/Order/' || (doc ->> '$.id')),
           name: doc -> '$.name',
           createdAt: doc -> '$.created_at',
           processedAt: doc -> '$.processed_at',
           updatedAt: doc -> '$.updated_at',
           currencyCode: doc -> '$.currency',
           totalPriceSet: {shopMoney: {amount: doc -> '$.total_price'}},
           subtotalPriceSet: {shopMoney: {amount: doc -> '$.subtotal_price'}},
           customer: CASE WHEN len(json_keys(doc, '$.customer')) > 0 THEN {
               id: coalesce(nullif(doc ->> '$.customer.admin_graphql_api_id', ''),
                            'gid://shopify/Customer/' || (doc ->> '$.customer.id'))
           } END,
           lineItems: {edges: [{node: {
               id: coalesce(nullif(item ->> '$.admin_graphql_api_id', ''),
                            'gid://shopify/LineItem/' || (item ->> '$.id')),
               title: json_extract(item, '$.title'),
               quantity: json_extract(item, '$.quantity'),
               sku: json_extract(item, '$.sku'),
               product: CASE WHEN (item ->> '$.product_id') IS NOT NULL
                             THEN {id: 'gid://shopify/Product/' || (item ->> '$.product_id')} END,
               originalUnitPriceSet: {shopMoney: {amount: json_extract(item, '$.price')}}
           }} FOR item IN items]}
       }) END AS record
FROM bodies
