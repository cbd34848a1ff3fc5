SELECT * FROM month_columns
