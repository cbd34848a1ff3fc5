, cycles AS (SELECT upload_id, min(month) AS cycle FROM month_columns JOIN uploads USING (upload_id) GROUP BY ALL),
sites AS (SELECT DISTINCT site_code FROM uploads WHERE site_code IS NOT NULL),
submitted AS (
  SELECT cycle, site_code, upload_id, uploaded_at, upload_id IN (SELECT upload_id FROM accepted) AS usable
  FROM uploads JOIN cycles USING (upload_id)
)
SELECT c.cycle, t.site_code,
       CASE WHEN count(s.upload_id) = 0 THEN 'missing' WHEN bool_or(s.usable) THEN 'accepted' ELSE 'rejected' END AS status,
       count(s.upload_id) AS n_uploads,
       last(s.upload_id ORDER BY s.uploaded_at, s.upload_id) FILTER (s.usable) AS upload_id,
       max(s.uploaded_at) FILTER (s.usable) AS uploaded_at
FROM (SELECT DISTINCT cycle FROM cycles) c CROSS JOIN sites t
LEFT JOIN submitted s ON s.cycle = c.cycle AND s.site_code = t.site_code
GROUP BY c.cycle, t.site_code
