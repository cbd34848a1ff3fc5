-- Units given up in one month and received in another, paired where their running totals overlap.
WITH planned AS (SELECT * FROM demand_entries WHERE scenario = 'PLAN'),
deltas AS (
  SELECT site, product_need, product_series, product_brand, product_market,
         CAST(date_trunc('month', month) AS DATE) AS month,
         coalesce(sum(qty) FILTER (scenario = 'REQUEST'), 0) - coalesce(sum(qty) FILTER (scenario = 'PLAN'), 0) AS delta
  FROM demand_entries
  WHERE scenario IN ('PLAN', 'REQUEST')
    AND site IN (SELECT site FROM planned) AND product_need IN (SELECT product_need FROM planned)
    AND product_brand IN (SELECT product_brand FROM planned) AND product_market IN (SELECT product_market FROM planned)
  GROUP BY ALL
),
spans AS (
  SELECT *, sum(abs(delta)) OVER w AS upto, sum(abs(delta)) OVER w - abs(delta) AS since, delta > 0 AS received
  FROM deltas WHERE delta <> 0
  WINDOW w AS (
    PARTITION BY site, product_need, product_series, product_brand, product_market, delta > 0 ORDER BY month
  )
),
ends AS (
  SELECT *, coalesce(max(upto) FILTER (NOT received) OVER g, 0) AS given_up, coalesce(max(upto) FILTER (received) OVER g, 0) AS taken
  FROM spans WINDOW g AS (PARTITION BY site, product_need, product_series, product_brand, product_market)
),
moves AS (
  SELECT a.site, a.product_need, a.product_series, a.product_brand, a.product_market,
         a.month AS from_month, b.month AS to_month, least(a.upto, b.upto) - greatest(a.since, b.since) AS qty
  FROM spans a JOIN spans b ON NOT a.received AND b.received AND a.site = b.site AND a.product_need = b.product_need
    AND a.product_series IS NOT DISTINCT FROM b.product_series AND a.product_brand = b.product_brand
    AND a.product_market = b.product_market AND a.since < b.upto AND b.since < a.upto
  UNION ALL
  SELECT site, product_need, product_series, product_brand, product_market,
         CASE WHEN NOT received THEN month END, CASE WHEN received THEN month END,
         upto - greatest(since, CASE WHEN received THEN given_up ELSE taken END)
  FROM ends
)
SELECT * FROM moves WHERE qty >= 0.000001
