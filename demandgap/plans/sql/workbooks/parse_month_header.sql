SELECT upload_id, sheet, position, CASE WHEN month IS NULL THEN cleaned ELSE
  ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'][month(month)]
  || strftime(month, '/%y') END AS normalised, month
FROM parsed
