SELECT upload_id, month, ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'][month(month)]
  || strftime(month, '/%y') AS label
FROM axis
