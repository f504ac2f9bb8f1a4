WITH pairings AS (
    SELECT (SELECT max(ingestion_date) FROM order_snapshots) AS ingestion_date,
           (SELECT max(ingestion_date) FROM product_snapshots) AS catalogue_date
)
FROM {{stored_silver}}
