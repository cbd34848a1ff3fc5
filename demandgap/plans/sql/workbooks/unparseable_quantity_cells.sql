SELECT upload_id, sheet, row_no, position, raw FROM quantities WHERE cell IS NOT NULL AND qty IS NULL
