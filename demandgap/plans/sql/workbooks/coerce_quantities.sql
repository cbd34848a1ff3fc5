SELECT upload_id, sheet, row_no, position, raw, qty FROM quantities
