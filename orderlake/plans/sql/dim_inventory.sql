SELECT sku, on_hand, unit_cost FROM raw_erp_costs
