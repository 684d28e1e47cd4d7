SELECT * FROM erp_product_costs
WHERE updated_at > ALL (SELECT timezone('UTC', last_updated_at) FROM meta_watermarks WHERE entity = 'erp_costs')
