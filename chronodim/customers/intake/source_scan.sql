-- The snapshot, unchanged, once per exchange format.
SELECT unnest(['csv', 'json', 'parquet']) AS source_format, * FROM src_customers
