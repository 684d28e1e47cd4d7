-- uses: sold_lines
SELECT (row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, product_title NULLS LAST))::INTEGER AS rank_no,
       product_title AS title, sum(revenue)::DECIMAL(22, 2) AS revenue
FROM sold_lines
GROUP BY product_title
QUALIFY rank_no <= 10
