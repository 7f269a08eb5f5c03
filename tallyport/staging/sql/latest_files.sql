-- The latest delivery of each saved trade file.
SELECT * FROM trade_batches
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY saved_at DESC, file_id DESC) = 1
