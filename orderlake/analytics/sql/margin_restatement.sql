-- uses: sold_lines, erp_sync_to_margin
SELECT year_month, sum(margin)::DECIMAL(22, 2) AS old_margin, sum(line_margin)::DECIMAL(22, 2) AS new_margin,
       (coalesce(new_margin, 0) - coalesce(old_margin, 0))::DECIMAL(22, 2) AS margin_change,
       count(*) FILTER (margin <> line_margin) AS repriced_lines,
       count(line_margin) FILTER (margin IS NULL) AS newly_costed_lines
FROM sold_lines JOIN erp_sync_to_margin USING (line_item_gid)
GROUP BY year_month
