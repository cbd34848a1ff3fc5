, cycles AS (SELECT upload_id, min(month) AS cycle FROM axis GROUP BY ALL),
export AS (SELECT DISTINCT ON (entry_id) * FROM demand_entries),
current AS (
  SELECT upload_id FROM accepted JOIN cycles USING (upload_id)
  WHERE cycle = (SELECT date_trunc('month', min(month)) FROM demand_entries)
  QUALIFY row_number() OVER (PARTITION BY workbook_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
both_sides AS (
  SELECT scenario, site, product_need, CAST(date_trunc('month', month) AS DATE) AS month, coalesce(qty, 0) AS export_qty,
         NULL AS workbook_qty
  FROM export
  UNION ALL
  SELECT scenario, site, product_need, month, NULL, coalesce(qty, 0) FROM lines JOIN current USING (upload_id)
)
SELECT scenario, site, product_need, month, sum(export_qty) AS export_qty, sum(workbook_qty) AS workbook_qty,
       coalesce(sum(export_qty), 0) - coalesce(sum(workbook_qty), 0) AS difference
FROM both_sides GROUP BY ALL
