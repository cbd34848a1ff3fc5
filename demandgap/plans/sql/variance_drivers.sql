WITH known AS (
  SELECT site, product, scenario, coalesce(qty, 0) AS qty FROM demand_entries
  WHERE scenario IN ('PLAN', 'REQUEST')
    AND site IN (SELECT site FROM demand_entries WHERE scenario = 'PLAN')
    AND product_need IN (SELECT product_need FROM demand_entries WHERE scenario = 'PLAN')
    AND product_brand IN (SELECT product_brand FROM demand_entries WHERE scenario = 'PLAN')
    AND product_market IN (SELECT product_market FROM demand_entries WHERE scenario = 'PLAN')
), gaps AS (
  SELECT site, product, sum(CASE WHEN scenario = 'REQUEST' THEN qty ELSE -qty END) AS gap FROM known GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER w AS driver_rank, sum(abs(gap)) OVER (PARTITION BY site) AS whole,
         coalesce(sum(abs(gap)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM gaps WINDOW w AS (PARTITION BY site ORDER BY round(abs(gap), 6) DESC, product ASC NULLS LAST)
)
SELECT site, product, gap, CAST(driver_rank AS INTEGER) AS driver_rank,
       CASE WHEN whole > 0 THEN abs(gap) / whole END AS share,
       coalesce(whole > 0 AND round(before / nullif(whole, 0), 9) < 0.8, false) AS is_driver
FROM ranked
