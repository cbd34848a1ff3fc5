-- Lines whose demand type is exactly FC.
SELECT entry_id, scenario, site, product_need, product_series, product_brand, product_market, demand_type, product, month, qty, note, loaded_at FROM demand_entries WHERE demand_type = 'FC'
