SELECT unnest(['csv', 'json', 'parquet']) AS format, * FROM learning_objects
