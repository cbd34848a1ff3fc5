-- The TOTAL GERAL rows of each of the four reports.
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
sv_rows AS (SELECT * FROM kept),
sv_plan AS (SELECT site, product_need, product_series, product_brand, product_market, m AS month, sum(qty) AS qty FROM sv_rows WHERE scenario = 'PLAN' GROUP BY ALL),
sv_request AS (SELECT site, product_need, product_series, product_brand, product_market, m AS month, sum(qty) AS qty FROM sv_rows WHERE scenario = 'REQUEST' GROUP BY ALL),
sv_groups AS (SELECT DISTINCT site, product_need, product_series, product_brand, product_market FROM sv_rows),
sv_cells AS (
  SELECT g.site, g.product_need, g.product_series, g.product_brand, g.product_market, a.month, coalesce(pl.qty, 0) AS plan_qty, coalesce(r.qty, 0) AS request_qty, coalesce(r.qty, 0) - coalesce(pl.qty, 0) AS value
  FROM sv_groups g CROSS JOIN axis a
  LEFT JOIN sv_plan pl ON pl.site IS NOT DISTINCT FROM g.site AND pl.product_need IS NOT DISTINCT FROM g.product_need AND pl.product_series IS NOT DISTINCT FROM g.product_series AND pl.product_brand IS NOT DISTINCT FROM g.product_brand AND pl.product_market IS NOT DISTINCT FROM g.product_market AND pl.month = a.month
  LEFT JOIN sv_request r ON r.site IS NOT DISTINCT FROM g.site AND r.product_need IS NOT DISTINCT FROM g.product_need AND r.product_series IS NOT DISTINCT FROM g.product_series AND r.product_brand IS NOT DISTINCT FROM g.product_brand AND r.product_market IS NOT DISTINCT FROM g.product_market AND r.month = a.month
),
sv_report AS (
  SELECT coalesce(site, '0') AS site, coalesce(product_need, '0') AS product_need, coalesce(product_series, '0') AS product_series, coalesce(product_brand, '0') AS product_brand, coalesce(product_market, '0') AS product_market, month, value FROM sv_cells
  UNION ALL
  SELECT coalesce(site, '0') AS site, coalesce(product_need, '0') AS product_need, coalesce(product_series, '0') AS product_series, coalesce(product_brand, '0') AS product_brand, coalesce(product_market, '0') AS product_market, NULL, sum(value) FROM sv_cells GROUP BY site, product_need, product_series, product_brand, product_market
  UNION ALL
  SELECT 'TOTAL GERAL' AS site, 'TOTAL GERAL' AS product_need, 'TOTAL GERAL' AS product_series, 'TOTAL GERAL' AS product_brand, 'TOTAL GERAL' AS product_market, a.month, coalesce((SELECT sum(c.value) FROM sv_cells c WHERE c.month = a.month), 0) FROM axis a
  UNION ALL
  SELECT 'TOTAL GERAL' AS site, 'TOTAL GERAL' AS product_need, 'TOTAL GERAL' AS product_series, 'TOTAL GERAL' AS product_brand, 'TOTAL GERAL' AS product_market, NULL, coalesce((SELECT sum(value) FROM sv_cells), 0)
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
),
rs_rows AS (SELECT * FROM kept),
rs_plan AS (SELECT site, product_need, m AS month, sum(qty) AS qty FROM rs_rows WHERE scenario = 'PLAN' GROUP BY ALL),
rs_request AS (SELECT site, product_need, m AS month, sum(qty) AS qty FROM rs_rows WHERE scenario = 'REQUEST' GROUP BY ALL),
rs_groups AS (SELECT DISTINCT site, product_need FROM rs_rows WHERE scenario = 'REQUEST'),
rs_cells AS (
  SELECT g.site, g.product_need, a.month, coalesce(pl.qty, 0) AS plan_qty, coalesce(r.qty, 0) AS request_qty, coalesce(r.qty, 0) AS value
  FROM rs_groups g CROSS JOIN axis a
  LEFT JOIN rs_plan pl ON pl.site IS NOT DISTINCT FROM g.site AND pl.product_need IS NOT DISTINCT FROM g.product_need AND pl.month = a.month
  LEFT JOIN rs_request r ON r.site IS NOT DISTINCT FROM g.site AND r.product_need IS NOT DISTINCT FROM g.product_need AND r.month = a.month
),
rs_report AS (
  SELECT coalesce(site, '0') AS site, coalesce(product_need, '0') AS product_need, month, value FROM rs_cells
  UNION ALL
  SELECT coalesce(site, '0') AS site, coalesce(product_need, '0') AS product_need, NULL, sum(value) FROM rs_cells GROUP BY site, product_need
  UNION ALL
  SELECT 'TOTAL GERAL' AS site, 'TOTAL GERAL' AS product_need, a.month, coalesce((SELECT sum(c.value) FROM rs_cells c WHERE c.month = a.month), 0) FROM axis a
  UNION ALL
  SELECT 'TOTAL GERAL' AS site, 'TOTAL GERAL' AS product_need, NULL, coalesce((SELECT sum(value) FROM rs_cells), 0)
),
fc_rows AS (SELECT * FROM kept WHERE demand_type = 'FC'),
fc_plan AS (SELECT site, product_need, product_series, product_brand, product_market, demand_type, product, m AS month, sum(qty) AS qty FROM fc_rows WHERE scenario = 'PLAN' GROUP BY ALL),
fc_request AS (SELECT site, product_need, product_series, product_brand, product_market, demand_type, product, m AS month, sum(qty) AS qty FROM fc_rows WHERE scenario = 'REQUEST' GROUP BY ALL),
fc_groups AS (SELECT DISTINCT site, product_need, product_series, product_brand, product_market, demand_type, product FROM fc_rows),
fc_cells AS (
  SELECT g.site, g.product_need, g.product_series, g.product_brand, g.product_market, g.demand_type, g.product, a.month, coalesce(pl.qty, 0) AS plan_qty, coalesce(r.qty, 0) AS request_qty, coalesce(r.qty, 0) - coalesce(pl.qty, 0) AS value
  FROM fc_groups g CROSS JOIN axis a
  LEFT JOIN fc_plan pl ON pl.site IS NOT DISTINCT FROM g.site AND pl.product_need IS NOT DISTINCT FROM g.product_need AND pl.product_series IS NOT DISTINCT FROM g.product_series AND pl.product_brand IS NOT DISTINCT FROM g.product_brand AND pl.product_market IS NOT DISTINCT FROM g.product_market AND pl.demand_type IS NOT DISTINCT FROM g.demand_type AND pl.product IS NOT DISTINCT FROM g.product AND pl.month = a.month
  LEFT JOIN fc_request r ON r.site IS NOT DISTINCT FROM g.site AND r.product_need IS NOT DISTINCT FROM g.product_need AND r.product_series IS NOT DISTINCT FROM g.product_series AND r.product_brand IS NOT DISTINCT FROM g.product_brand AND r.product_market IS NOT DISTINCT FROM g.product_market AND r.demand_type IS NOT DISTINCT FROM g.demand_type AND r.product IS NOT DISTINCT FROM g.product AND r.month = a.month
),
fc_report AS (
  SELECT coalesce(site, '0') AS site, coalesce(product_need, '0') AS product_need, coalesce(product_series, '0') AS product_series, coalesce(product_brand, '0') AS product_brand, coalesce(product_market, '0') AS product_market, coalesce(demand_type, '0') AS demand_type, coalesce(product, '0') AS product, month, value FROM fc_cells
  UNION ALL
  SELECT coalesce(site, '0') AS site, coalesce(product_need, '0') AS product_need, coalesce(product_series, '0') AS product_series, coalesce(product_brand, '0') AS product_brand, coalesce(product_market, '0') AS product_market, coalesce(demand_type, '0') AS demand_type, coalesce(product, '0') AS product, NULL, sum(value) FROM fc_cells GROUP BY site, product_need, product_series, product_brand, product_market, demand_type, product
  UNION ALL
  SELECT 'TOTAL GERAL' AS site, 'TOTAL GERAL' AS product_need, 'TOTAL GERAL' AS product_series, 'TOTAL GERAL' AS product_brand, 'TOTAL GERAL' AS product_market, 'TOTAL GERAL' AS demand_type, 'TOTAL GERAL' AS product, a.month, coalesce((SELECT sum(c.value) FROM fc_cells c WHERE c.month = a.month), 0) FROM axis a
  UNION ALL
  SELECT 'TOTAL GERAL' AS site, 'TOTAL GERAL' AS product_need, 'TOTAL GERAL' AS product_series, 'TOTAL GERAL' AS product_brand, 'TOTAL GERAL' AS product_market, 'TOTAL GERAL' AS demand_type, 'TOTAL GERAL' AS product, NULL, coalesce((SELECT sum(value) FROM fc_cells), 0)
)
SELECT 'Step1_Comparativo_Serie' AS report, month, value FROM sv_report WHERE site = 'TOTAL GERAL'
UNION ALL
SELECT 'Step1_Comparativo_Need' AS report, month, value FROM nv_report WHERE site = 'TOTAL GERAL'
UNION ALL
SELECT 'Resumo_Request_Product_Need' AS report, month, value FROM rs_report WHERE site = 'TOTAL GERAL'
UNION ALL
SELECT 'REQ x PLAN FC - Produto Mensal' AS report, month, value FROM fc_report WHERE site = 'TOTAL GERAL'
