-- uses: sold_lines
SELECT order_gid, load_id, subtotal_amount, sum(revenue)::DECIMAL(22, 2) AS item_total,
       (subtotal_amount - item_total)::DECIMAL(22, 2) AS difference, count(*) AS line_count
FROM sold_lines JOIN stg_orders USING (order_gid) JOIN raw_orders ON gid = order_gid
GROUP BY order_gid, load_id, subtotal_amount
HAVING difference NOT BETWEEN -0.01 AND 0.01
