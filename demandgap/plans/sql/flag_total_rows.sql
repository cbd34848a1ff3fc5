-- The site-and-need variance rows flagged where the upper-cased site is TOTAL GERAL.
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
nv_rows AS (SELECT * FROM kept),
nv_plan AS (SELECT site, product_need, m AS month, sum(qty) AS qty FROM nv_rows WHERE scenario = 'PLAN' GROUP BY ALL),
nv_request AS (SELECT site, product_need, m AS month, sum(qty) AS qty FROM nv_rows WHERE scenario = 'REQUEST' GROUP BY ALL),
nv_groups AS (SELECT DISTINCT site, product_need FROM nv_rows),
nv_cells AS (
  SELECT g.site, g.product_need, a.month, coalesce(pl.qty, 0) AS plan_qty, coalesce(r.qty, 0) AS request_qty, coalesce(r.qty, 0) - coalesce(pl.qty, 0) AS value
  FROM nv_groups g CROSS JOIN axis a
  LEFT JOIN nv_plan pl ON pl.site IS NOT DISTINCT FROM g.site AND pl.product_need IS NOT DISTINCT FROM g.product_need AND pl.month = a.month
  LEFT JOIN nv_request r ON r.site IS NOT DISTINCT FROM g.site AND r.product_need IS NOT DISTINCT FROM g.product_need AND r.month = a.month
),
nv_report AS (
  SELECT coalesce(site, '0') AS site, coalesce(product_need, '0') AS product_need, month, value FROM nv_cells
  UNION ALL
  SELECT coalesce(site, '0') AS site, coalesce(product_need, '0') AS product_need, NULL, sum(value) FROM nv_cells GROUP BY site, product_need
  UNION ALL
  SELECT 'TOTAL GERAL' AS site, 'TOTAL GERAL' AS product_need, a.month, coalesce((SELECT sum(c.value) FROM nv_cells c WHERE c.month = a.month), 0) FROM axis a
  UNION ALL
  SELECT 'TOTAL GERAL' AS site, 'TOTAL GERAL' AS product_need, NULL, coalesce((SELECT sum(value) FROM nv_cells), 0)
)
SELECT site, product_need, month, coalesce(upper(site) = 'TOTAL GERAL', false) AS is_total FROM nv_report
