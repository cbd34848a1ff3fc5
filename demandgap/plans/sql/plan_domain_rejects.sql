-- Lines the plan-domain rule drops, with the first failing column in brand, market, site, need order.
WITH reasons AS (
  SELECT entry_id, scenario, CASE
    WHEN product_brand IS NULL THEN 'product_brand null'
    WHEN product_brand NOT IN (SELECT product_brand FROM demand_entries WHERE scenario = 'PLAN' AND product_brand IS NOT NULL) THEN 'product_brand unknown'
    WHEN product_market IS NULL THEN 'product_market null'
    WHEN product_market NOT IN (SELECT product_market FROM demand_entries WHERE scenario = 'PLAN' AND product_market IS NOT NULL) THEN 'product_market unknown'
    WHEN site IS NULL THEN 'site null'
    WHEN site NOT IN (SELECT site FROM demand_entries WHERE scenario = 'PLAN' AND site IS NOT NULL) THEN 'site unknown'
    WHEN product_need IS NULL THEN 'product_need null'
    WHEN product_need NOT IN (SELECT product_need FROM demand_entries WHERE scenario = 'PLAN' AND product_need IS NOT NULL) THEN 'product_need unknown'
  END AS reason FROM demand_entries
)
SELECT * FROM reasons WHERE reason IS NOT NULL
