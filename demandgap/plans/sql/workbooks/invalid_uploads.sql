, wanted AS (
  SELECT sheet, header FROM (VALUES ('PLAN'), ('REQUEST')) s(sheet), (VALUES
    ('SITE'), ('PRODUCT NEED'), ('PRODUCT SERIES'), ('PRODUCT BRAND'), ('PRODUCT MARKET'), ('DEMAND TYPE')) h(header)
)
SELECT upload_id, 'missing sheet ' || sheet AS reason FROM uploads, (VALUES ('PLAN'), ('REQUEST')) s(sheet)
WHERE NOT list_contains(sheet_names, sheet)
UNION
SELECT upload_id, 'no month columns' FROM paired WHERE upload_id NOT IN (SELECT upload_id FROM accepted)
UNION
SELECT upload_id, sheet || ' lacks ' || header FROM paired, wanted
WHERE (upload_id, sheet, header) NOT IN (SELECT (upload_id, sheet, header) FROM named WHERE header IS NOT NULL)
UNION
SELECT upload_id, 'REQUEST lacks ' || name FROM plan_keys JOIN paired USING (upload_id) WHERE request_position IS NULL
