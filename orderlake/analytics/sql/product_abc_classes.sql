-- uses: sold_lines
WITH selling AS (
    SELECT product_gid, sum(revenue)::DECIMAL(22, 2) AS revenue FROM sold_lines
    WHERE product_key IS NOT NULL GROUP BY product_gid HAVING sum(revenue) > 0
), ranked AS (
    SELECT *, row_number() OVER best AS rank_no, sum(revenue) OVER best AS through, sum(revenue) OVER () AS overall
    FROM selling
    WINDOW best AS (ORDER BY revenue DESC, product_gid)
)
SELECT product_gid, revenue, rank_no, through::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (through - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (through - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
