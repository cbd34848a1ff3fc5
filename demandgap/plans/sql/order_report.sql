-- Row order of the series report: keys ascending, null series after others, total last.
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
),
sv_groups AS (SELECT DISTINCT site, product_need, product_series, product_brand, product_market FROM kept),
ranked AS (
  SELECT 0 AS is_total, * FROM sv_groups
  UNION ALL
  SELECT 1, NULL, NULL, NULL, NULL, NULL
)
SELECT CAST(row_number() OVER (ORDER BY is_total, site ASC NULLS LAST, product_need ASC NULLS LAST, product_series ASC NULLS LAST, product_brand ASC NULLS LAST, product_market ASC NULLS LAST) AS INTEGER) AS ordinal,
  CASE WHEN is_total = 1 THEN 'TOTAL GERAL' ELSE coalesce(site, '0') END AS site, CASE WHEN is_total = 1 THEN 'TOTAL GERAL' ELSE coalesce(product_need, '0') END AS product_need, CASE WHEN is_total = 1 THEN 'TOTAL GERAL' ELSE coalesce(product_series, '0') END AS product_series, CASE WHEN is_total = 1 THEN 'TOTAL GERAL' ELSE coalesce(product_brand, '0') END AS product_brand, CASE WHEN is_total = 1 THEN 'TOTAL GERAL' ELSE coalesce(product_market, '0') END AS product_market
FROM ranked
