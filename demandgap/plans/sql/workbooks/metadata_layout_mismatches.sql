SELECT upload_id, name AS header FROM plan_keys JOIN paired USING (upload_id) WHERE request_position IS NULL
