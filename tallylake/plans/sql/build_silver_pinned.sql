WITH pairings AS (SELECT DATE '2024-11-30' AS ingestion_date, DATE '2024-04-01' AS catalogue_date)
FROM {{stored_silver}}
