, versions AS (
  SELECT workbook_name, upload_id,
         lag(upload_id) OVER (PARTITION BY workbook_name ORDER BY uploaded_at, upload_id) AS previous_upload_id
  FROM accepted
),
compared AS (
  SELECT DISTINCT v.*, a.month FROM versions v JOIN axis a ON a.upload_id IN (v.upload_id, v.previous_upload_id)
  WHERE v.previous_upload_id IS NOT NULL
),
sums AS (
  SELECT upload_id, month, coalesce(sum(qty) FILTER (scenario = 'PLAN'), 0) AS plan_qty,
         coalesce(sum(qty) FILTER (scenario = 'REQUEST'), 0) AS request_qty
  FROM lines GROUP BY ALL
)
SELECT workbook_name, c.upload_id, previous_upload_id, c.month,
       coalesce(s.plan_qty, 0) AS plan_qty, coalesce(s.request_qty, 0) AS request_qty,
       coalesce(s.plan_qty, 0) - coalesce(p.plan_qty, 0) AS plan_delta,
       coalesce(s.request_qty, 0) - coalesce(p.request_qty, 0) AS request_delta
FROM compared c
LEFT JOIN sums s ON s.upload_id = c.upload_id AND s.month = c.month
LEFT JOIN sums p ON p.upload_id = c.previous_upload_id AND p.month = c.month
