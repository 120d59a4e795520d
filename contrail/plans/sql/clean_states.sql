SELECT * FROM processed_rows
