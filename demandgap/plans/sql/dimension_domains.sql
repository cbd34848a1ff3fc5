-- Distinct PLAN values of each filter dimension, ranked from 1 in code-point order.
WITH d AS (
  SELECT DISTINCT 'product_brand' AS dimension, product_brand AS value FROM demand_entries WHERE scenario = 'PLAN' AND product_brand IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'product_market' AS dimension, product_market AS value FROM demand_entries WHERE scenario = 'PLAN' AND product_market IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'site' AS dimension, site AS value FROM demand_entries WHERE scenario = 'PLAN' AND site IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'product_need' AS dimension, product_need AS value FROM demand_entries WHERE scenario = 'PLAN' AND product_need IS NOT NULL
)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS INTEGER) AS rank FROM d
