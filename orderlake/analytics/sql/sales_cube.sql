-- uses: sold_lines
SELECT grouping(year_month, vendor, product_type)::INTEGER AS rollup_level, year_month, vendor, product_type,
       count(*) AS line_count, count(DISTINCT order_gid) AS order_count, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(22, 2) AS revenue, sum(margin)::DECIMAL(22, 2) AS margin
FROM sold_lines
GROUP BY CUBE (year_month, vendor, product_type)
HAVING count(*) > 0
