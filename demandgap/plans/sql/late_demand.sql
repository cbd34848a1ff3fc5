-- Each site's entries loaded after the longest-filled unbroken run of load days, and its gap without and with them.
WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, scenario, site, coalesce(qty, 0) AS qty,
         CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM demand_entries WHERE scenario IN ('PLAN', 'REQUEST')
),
days AS (SELECT scenario, day, count(*) AS n FROM entries GROUP BY ALL),
starts AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY scenario ORDER BY day) > 1, true) AS is_start FROM days
),
runs AS (SELECT *, count_if(is_start) OVER (PARTITION BY scenario ORDER BY day) AS run FROM starts),
ends AS (
  SELECT scenario, max(day) AS last_day FROM runs GROUP BY scenario, run
  QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY sum(n) DESC, max(day)) = 1
),
marked AS (
  SELECT e.*, day > last_day AS late, CASE scenario WHEN 'REQUEST' THEN qty ELSE -qty END AS signed
  FROM entries e JOIN ends USING (scenario)
)
SELECT site, count(*) AS n_entries, count_if(late) AS n_late,
       coalesce(sum(qty) FILTER (late AND scenario = 'PLAN'), 0) AS late_plan_qty,
       coalesce(sum(qty) FILTER (late AND scenario = 'REQUEST'), 0) AS late_request_qty,
       coalesce(sum(signed) FILTER (NOT late), 0) AS gap_on_time, sum(signed) AS gap
FROM marked GROUP BY site
