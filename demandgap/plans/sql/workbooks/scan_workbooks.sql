SELECT * FROM scanned
