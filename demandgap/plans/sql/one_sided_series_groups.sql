-- Series-level groups with kept lines in only one scenario, with that side's total.
WITH lines AS (
  SELECT *, CAST(date_trunc('month', month) AS DATE) AS m FROM demand_entries
),
axis AS (SELECT DISTINCT m AS month FROM lines),
kept AS (
  SELECT * FROM lines
  WHERE scenario IN ('PLAN', 'REQUEST')
    AND site IN (SELECT site FROM demand_entries WHERE scenario = 'PLAN' AND site IS NOT NULL)
    AND product_need IN (SELECT product_need FROM demand_entries WHERE scenario = 'PLAN' AND product_need IS NOT NULL)
    AND product_brand IN (SELECT product_brand FROM demand_entries WHERE scenario = 'PLAN' AND product_brand IS NOT NULL)
    AND product_market IN (SELECT product_market FROM demand_entries WHERE scenario = 'PLAN' AND product_market IS NOT NULL)
)
SELECT site, product_need, product_series, product_brand, product_market, min(scenario) AS side, coalesce(sum(qty), 0) AS qty FROM kept GROUP BY ALL HAVING count(DISTINCT scenario) = 1
