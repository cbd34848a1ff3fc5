, cycles AS (SELECT upload_id, min(month) AS cycle FROM axis GROUP BY ALL),
current AS (
  SELECT upload_id, cycle FROM accepted JOIN cycles USING (upload_id)
  QUALIFY row_number() OVER (PARTITION BY workbook_name, cycle ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
cycle_lines AS (SELECT cycle, lines.* FROM lines JOIN current USING (upload_id)),
sums AS (
  SELECT cycle, site, product_need, month, coalesce(sum(qty) FILTER (scenario = 'PLAN'), 0) AS plan_qty,
         coalesce(sum(qty) FILTER (scenario = 'REQUEST'), 0) AS request_qty, bool_or(scenario = 'REQUEST') AS requested
  FROM cycle_lines GROUP BY ALL
),
plans AS (SELECT DISTINCT cycle, site, month FROM cycle_lines WHERE scenario = 'PLAN'),
followed AS (
  SELECT s.*, (SELECT min(p.cycle) FROM plans p WHERE p.site IS NOT DISTINCT FROM s.site AND p.cycle > s.cycle) AS next_cycle
  FROM sums s WHERE requested
),
taken_up AS (
  SELECT f.*, CASE WHEN p.cycle IS NOT NULL THEN coalesce(n.plan_qty, 0) END AS next_plan_qty
  FROM followed f
  LEFT JOIN plans p ON p.cycle = f.next_cycle AND p.site IS NOT DISTINCT FROM f.site AND p.month = f.month
  LEFT JOIN sums n ON n.cycle = f.next_cycle AND n.site IS NOT DISTINCT FROM f.site
    AND n.product_need IS NOT DISTINCT FROM f.product_need AND n.month = f.month
)
SELECT cycle, site, product_need, month, plan_qty, request_qty, next_cycle, next_plan_qty,
       request_qty - next_plan_qty AS gap
FROM taken_up
