-- Each upload's four reports over the lines that its PLAN and the choices before this keep.
, planned AS (SELECT upload_id, site, product_need, product_brand, product_market FROM scanned WHERE scenario = 'PLAN'),
described AS (
  SELECT upload_id, sheet AS scenario, row_no,
         list(cells[CASE sheet WHEN 'PLAN' THEN k.position ELSE request_position END + 1] ORDER BY k.position) AS keys
  FROM known JOIN plan_keys k USING (upload_id) GROUP BY ALL
),
kept AS (
  SELECT l.*, d.keys FROM lines l LEFT JOIN described d USING (upload_id, scenario, row_no)
  WHERE EXISTS (FROM planned p WHERE p.upload_id = l.upload_id AND p.site = l.site)
    AND EXISTS (FROM planned p WHERE p.upload_id = l.upload_id AND p.product_need = l.product_need)
    AND EXISTS (FROM planned p WHERE p.upload_id = l.upload_id AND p.product_brand = l.product_brand)
    AND EXISTS (FROM planned p WHERE p.upload_id = l.upload_id AND p.product_market = l.product_market)
    AND NOT EXISTS (
      FROM choices c WHERE c.upload_id = l.upload_id AND NOT coalesce(list_contains(chosen, CASE dimension
        WHEN 'SITE' THEN site WHEN 'PRODUCT NEED' THEN product_need
        WHEN 'PRODUCT BRAND' THEN product_brand WHEN 'PRODUCT MARKET' THEN product_market END), false)
    )
),
sheet_names AS (SELECT upload_id, sheet, list(header) AS headers FROM named GROUP BY ALL),
produced AS (
  SELECT upload_id, report, len(needed) AS n_keys
  FROM accepted, (VALUES
    ('Step1_Comparativo_Serie', ['SITE', 'PRODUCT NEED', 'PRODUCT SERIES', 'PRODUCT BRAND', 'PRODUCT MARKET']),
    ('Step1_Comparativo_Need', ['SITE', 'PRODUCT NEED']),
    ('Resumo_Request_Product_Need', ['SITE', 'PRODUCT NEED'])
  ) r(report, needed)
  WHERE (SELECT count(*) FROM sheet_names s WHERE s.upload_id = accepted.upload_id AND sheet IN ('PLAN', 'REQUEST')
         AND list_has_all(headers, needed)) = 2
  UNION ALL
  SELECT upload_id, 'REQ x PLAN FC - Produto Mensal', count(*) FROM accepted JOIN plan_keys USING (upload_id)
  GROUP BY upload_id HAVING count(*) = count(request_position)
),
counted AS (
  SELECT upload_id, 'Step1_Comparativo_Serie' AS report,
         [site, product_need, product_series, product_brand, product_market] AS keys, month,
         CASE scenario WHEN 'REQUEST' THEN qty ELSE -qty END AS qty FROM kept
  UNION ALL
  SELECT upload_id, 'Step1_Comparativo_Need', [site, product_need], month,
         CASE scenario WHEN 'REQUEST' THEN qty ELSE -qty END FROM kept
  UNION ALL
  SELECT upload_id, 'Resumo_Request_Product_Need', [site, product_need], month, qty FROM kept WHERE scenario = 'REQUEST'
  UNION ALL
  SELECT upload_id, 'REQ x PLAN FC - Produto Mensal', keys, month,
         CASE scenario WHEN 'REQUEST' THEN qty ELSE -qty END FROM kept WHERE demand_type = 'FC'
),
sums AS (
  SELECT upload_id, report, keys, month, sum(qty) AS qty FROM counted JOIN produced USING (upload_id, report) GROUP BY ALL
),
monthly AS (
  SELECT g.*, a.month, coalesce(s.qty, 0) AS value
  FROM (SELECT DISTINCT upload_id, report, keys FROM sums) g JOIN axis a USING (upload_id)
  LEFT JOIN sums s USING (upload_id, report, keys, month)
),
totals AS (
  SELECT upload_id, report, n_keys, a.month, coalesce(sum(m.value), 0) AS value
  FROM produced JOIN axis a USING (upload_id) LEFT JOIN monthly m USING (upload_id, report, month) GROUP BY ALL
),
reports AS (
  SELECT upload_id, report, keys, month, value FROM monthly
  UNION ALL
  SELECT upload_id, report, keys, NULL, sum(value) FROM monthly GROUP BY ALL
  UNION ALL
  SELECT upload_id, report, list_transform(range(n_keys), lambda k: 'TOTAL GERAL'), month, value FROM totals
  UNION ALL
  SELECT upload_id, report, list_transform(range(n_keys), lambda k: 'TOTAL GERAL'), NULL, sum(value) FROM totals GROUP BY ALL
)
SELECT upload_id, report, list_transform(keys, lambda k: coalesce(k, '0')) AS keys, month, value FROM reports
