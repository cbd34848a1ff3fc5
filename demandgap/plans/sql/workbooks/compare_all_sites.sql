, current AS (
  SELECT upload_id FROM uploads
  QUALIFY row_number() OVER (PARTITION BY workbook_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
demand AS (SELECT lines.* FROM lines JOIN accepted USING (upload_id) JOIN current USING (upload_id)),
months AS (SELECT DISTINCT month FROM axis JOIN current USING (upload_id)),
planned AS (SELECT * FROM demand WHERE scenario = 'PLAN'),
kept AS (
  SELECT * FROM demand
  WHERE site IN (SELECT site FROM planned) AND product_need IN (SELECT product_need FROM planned)
    AND product_brand IN (SELECT product_brand FROM planned) AND product_market IN (SELECT product_market FROM planned)
),
gaps AS (
  SELECT site, product_need, month, sum(CASE scenario WHEN 'REQUEST' THEN qty ELSE -qty END) AS gap FROM kept GROUP BY ALL
),
monthly AS (
  SELECT g.site, g.product_need, m.month, coalesce(gap, 0) AS value
  FROM (SELECT DISTINCT site, product_need FROM gaps) g CROSS JOIN months m LEFT JOIN gaps USING (site, product_need, month)
),
totals AS (
  SELECT 'TOTAL GERAL' AS site, 'TOTAL GERAL' AS product_need, m.month, coalesce(sum(value), 0) AS value
  FROM months m LEFT JOIN monthly USING (month) GROUP BY m.month
),
report AS (SELECT * FROM monthly UNION ALL SELECT * FROM totals)
SELECT * FROM report
UNION ALL
SELECT site, product_need, NULL, sum(value) FROM report GROUP BY site, product_need
