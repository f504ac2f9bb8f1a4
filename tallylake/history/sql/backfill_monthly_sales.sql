WITH pairings AS (
    SELECT day AS ingestion_date,
           (SELECT max(ingestion_date) FROM product_snapshots WHERE ingestion_date <= day)
               AS catalogue_date
    FROM (SELECT DISTINCT ingestion_date AS day FROM order_snapshots)
)
SELECT ingestion_date, catalogue_date, year, month,
       sum(Revenue)::DOUBLE AS revenue, sum(Quantity)::BIGINT AS quantity
FROM {{snapshot_lines}}
GROUP BY ALL
