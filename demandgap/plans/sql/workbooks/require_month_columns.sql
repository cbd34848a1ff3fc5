SELECT upload_id FROM paired WHERE upload_id NOT IN (SELECT upload_id FROM axis)
