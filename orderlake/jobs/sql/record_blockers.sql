-- uses: all_records
-- Valid records with the number of each kind of defect that fails a rebuild.
SELECT *,
       record ->> '$.subtotalPriceSet.shopMoney.amount' AS subtotal_text,
       [line.id FOR line IN lines] AS line_ids,
       MAP {
           'bad_total': (total_text IS NOT NULL AND total_amount IS NULL)::BIGINT,
           'bad_subtotal': (subtotal_text IS NOT NULL AND try_cast(subtotal_text AS DECIMAL(12, 2)) IS NULL)::BIGINT,
           'bad_price': len([1 FOR line IN lines
                             IF line.price IS NOT NULL AND try_cast(line.price AS DECIMAL(12, 2)) IS NULL]),
           'bad_quantity': len([1 FOR line IN lines IF line.quantity IS NOT NULL
                                AND try_cast(regexp_extract(line.quantity, '^-?\d+$') AS INTEGER) IS NULL]),
           'null_line_id': len([1 FOR id IN line_ids IF id IS NULL]),
           'repeated_line_id': coalesce(len([1 FOR n IN map_values(list_histogram(line_ids)) IF n > 1]), 0)
       } AS defects,
       list_sum([try_cast(line.quantity AS INTEGER) * try_cast(line.price AS DECIMAL(12, 2))
                 FOR line IN lines]) AS line_revenue,
       coalesce(list_sum(map_values(defects)) > 0
                OR NOT regexp_full_match(record ->> '$.numberOfOrders', '-?\d{1,9}')
                OR CAST(processed_at AS DATE) > DATE '2026-07-12'
                OR abs(line_revenue - try_cast(subtotal_text AS DECIMAL(12, 2))) > 0.01, false) AS fails_load
FROM all_records
WHERE fault IS NULL
