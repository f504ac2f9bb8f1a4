SELECT unnest(['parquet', 'csv', 'sql']) AS sink, * FROM {{gold_totals}}
