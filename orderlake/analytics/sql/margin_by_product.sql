-- uses: sold_lines
SELECT product_key, product_title AS title, sum(revenue)::DECIMAL(22, 2) AS revenue,
       sum(cost)::DECIMAL(22, 2) AS cost, sum(margin)::DECIMAL(22, 2) AS margin,
       ((sum(margin) * 10000000)::BIGINT // nullif((sum(revenue) * 100)::BIGINT, 0) * 0.001)::DECIMAL(22, 2)
           AS margin_pct
FROM sold_lines
WHERE margin IS NOT NULL
GROUP BY product_key, product_title
