SELECT ProductID, ProductName, Price::DOUBLE AS Price,
       min(ingestion_date) OVER (PARTITION BY ProductID) AS first_seen, ingestion_date AS last_seen,
       ingestion_date = (SELECT max(ingestion_date) FROM product_snapshots) AS listed
FROM {{catalogue_entries}}
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY ProductID)
