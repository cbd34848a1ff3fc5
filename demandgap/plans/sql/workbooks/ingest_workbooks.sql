SELECT upload_id, workbook_name, uploaded_at, scenario, row_no, site, product_need, product_series, product_brand,
       product_market, demand_type, month, qty
FROM lines JOIN accepted USING (upload_id)
