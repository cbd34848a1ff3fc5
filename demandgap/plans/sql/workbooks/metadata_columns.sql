SELECT upload_id, position, name AS header FROM plan_keys
