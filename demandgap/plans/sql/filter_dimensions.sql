-- Lines of either scenario whose market is exactly MERCADO INTERNO or EXPORTAÇÃO (composed form).
SELECT entry_id, scenario, site, product_need, product_series, product_brand, product_market, demand_type, product, month, qty, note, loaded_at FROM demand_entries WHERE product_market IN ('MERCADO INTERNO', 'EXPORTAÇÃO')
