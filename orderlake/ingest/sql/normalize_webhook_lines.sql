-- uses: delivered_orders
SELECT arrival_seq, (place - 1)::INTEGER AS line_pos, line ->> '$.id' AS line_item_gid,
       line ->> '$.product.id' AS product_gid, line ->> '$.title' AS title, line ->> '$.sku' AS sku,
       line ->> '$.quantity' AS quantity_text, line ->> '$.originalUnitPriceSet.shopMoney.amount' AS price_text
FROM delivered_orders, unnest(json_extract(record, '$.lineItems.edges[*].node')) WITH ORDINALITY lines(line, place)
