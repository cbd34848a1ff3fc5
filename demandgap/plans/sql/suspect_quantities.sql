WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, scenario, site, product_need, product, month, qty FROM demand_entries
), typical AS (
  SELECT product_need, median(abs(qty)) AS typical_qty FROM entries WHERE qty <> 0 GROUP BY product_need
)
SELECT entry_id, scenario, site, e.product_need, product, month, qty, typical_qty
FROM entries e JOIN typical t ON e.product_need IS NOT DISTINCT FROM t.product_need
WHERE abs(qty) >= 1000 * typical_qty
