-- Quantity per scenario, series-level keys and month over all lines; nulls count 0.
SELECT scenario, site, product_need, product_series, product_brand, product_market,
  CAST(date_trunc('month', month) AS DATE) AS month, coalesce(sum(qty), 0) AS qty
FROM demand_entries GROUP BY ALL
