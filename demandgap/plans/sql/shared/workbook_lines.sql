-- From raw sheets to one quantity per row and month. Statements on workbooks start with these.
WITH uploads AS (
  SELECT upload_id, any_value(workbook_name) AS workbook_name, any_value(site_code) AS site_code,
         any_value(uploaded_at) AS uploaded_at, any_value(sheet_names) AS sheet_names
  FROM workbook_uploads GROUP BY upload_id
),
paired AS (
  SELECT * FROM uploads WHERE list_contains(sheet_names, 'PLAN') AND list_contains(sheet_names, 'REQUEST')
),
cleaned AS (
  SELECT *, regexp_replace(
    lower(regexp_replace(replace(header, chr(160), ' '), '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')), '[-_ ]+', '/', 'g'
  ) AS cleaned
  FROM sheet_headers
),
spelled AS (
  SELECT *, regexp_extract(
    cleaned, '^(jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez)(?:/([0-9]{2,4})|([0-9]{2}))$', ['name', 'long', 'short']
  ) AS part
  FROM cleaned
),
dated AS (
  SELECT *, list_position(
    ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'], part.name
  ) AS month_no, part.long || part.short AS digits
  FROM spelled
),
parsed AS (
  SELECT upload_id, sheet, position, header, header_date, cleaned, CASE
    WHEN header_date IS NOT NULL THEN CAST(date_trunc('month', header_date) AS DATE)
    WHEN coalesce(part.name, '') = '' THEN NULL
    WHEN length(digits) = 4 THEN make_date(CAST(digits AS BIGINT), month_no, 1)
    WHEN CAST(right(digits, 2) AS BIGINT) < 69 THEN make_date(2000 + CAST(right(digits, 2) AS BIGINT), month_no, 1)
    ELSE make_date(1900 + CAST(right(digits, 2) AS BIGINT), month_no, 1)
  END AS month
  FROM dated
),
month_columns AS (
  SELECT upload_id, sheet, position, header, month FROM parsed WHERE month IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY upload_id, sheet, header_date, CASE WHEN header_date IS NULL THEN header END ORDER BY position
  ) = 1
),
axis AS (
  SELECT DISTINCT upload_id, month FROM month_columns JOIN paired USING (upload_id) WHERE sheet IN ('PLAN', 'REQUEST')
),
accepted AS (SELECT * FROM paired WHERE upload_id IN (SELECT upload_id FROM axis)),
named AS (
  SELECT upload_id, sheet, header, min(position) AS position FROM sheet_headers GROUP BY ALL
),
layout AS (
  SELECT upload_id, sheet,
         max(position) FILTER (header = 'SITE') AS site_at,
         max(position) FILTER (header = 'PRODUCT NEED') AS need_at,
         max(position) FILTER (header = 'PRODUCT SERIES') AS series_at,
         max(position) FILTER (header = 'PRODUCT BRAND') AS brand_at,
         max(position) FILTER (header = 'PRODUCT MARKET') AS market_at,
         max(position) FILTER (header = 'DEMAND TYPE') AS type_at
  FROM named GROUP BY ALL
),
known AS (
  SELECT upload_id, sheet, row_no, cells AS raw_cells, list_transform(cells, lambda c: CASE WHEN c NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',
    'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
  ) THEN c END) AS cells
  FROM sheet_rows JOIN paired USING (upload_id) WHERE sheet IN ('PLAN', 'REQUEST')
),
scanned AS (
  SELECT upload_id, sheet AS scenario, row_no, cells[site_at + 1] AS site, cells[need_at + 1] AS product_need,
         cells[series_at + 1] AS product_series, cells[brand_at + 1] AS product_brand,
         cells[market_at + 1] AS product_market, cells[type_at + 1] AS demand_type
  FROM known LEFT JOIN layout USING (upload_id, sheet)
),
month_cells AS (
  SELECT upload_id, sheet, row_no, m.position, m.month, raw_cells[m.position + 1] AS raw, cells[m.position + 1] AS cell
  FROM known JOIN month_columns m USING (upload_id, sheet)
),
numbers AS (
  SELECT *, CASE WHEN regexp_full_match(cell, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
    THEN TRY_CAST(regexp_replace(cell, '^[\s\v]*\+?|[\s\v]+$', '', 'g') AS DOUBLE) END AS number
  FROM month_cells
),
quantities AS (SELECT *, CASE WHEN isfinite(number) THEN number END AS qty FROM numbers),
lines AS (
  SELECT s.*, q.month, q.qty
  FROM scanned s JOIN (
    SELECT upload_id, sheet AS scenario, row_no, month, sum(qty) AS qty FROM quantities GROUP BY ALL
  ) q USING (upload_id, scenario, row_no)
),
columns AS (
  SELECT *, base || CASE WHEN nth > 1 THEN '.' || (nth - 1) ELSE '' END AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, sheet, base ORDER BY position) AS nth
    FROM (SELECT *, coalesce(header, CAST(header_date AS VARCHAR), 'Unnamed: ' || position) AS base FROM sheet_headers)
  )
),
plan_keys AS (
  SELECT p.upload_id, p.position, p.name, r.position AS request_position
  FROM columns p LEFT JOIN columns r ON r.upload_id = p.upload_id AND r.sheet = 'REQUEST' AND r.name = p.name
  WHERE p.sheet = 'PLAN' AND p.position < (
    SELECT min(m.position) FROM month_columns m WHERE m.upload_id = p.upload_id AND m.sheet = 'PLAN'
  )
)
