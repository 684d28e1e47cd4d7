-- uses: sold_lines
SELECT count(margin) AS costed_lines, count(*) - count(margin) AS uncosted_lines,
       sum(margin)::DECIMAL(22, 2) AS margin,
       ((sum(margin) * 10000000)::BIGINT // nullif((sum(revenue) FILTER (margin IS NOT NULL) * 100)::BIGINT, 0)
        * 0.001)::DECIMAL(22, 2) AS margin_pct
FROM sold_lines
