SELECT workbook_name, last(upload_id ORDER BY uploaded_at, upload_id) AS upload_id, max(uploaded_at) AS uploaded_at,
       count(*) AS n_versions
FROM uploads GROUP BY workbook_name
