WITH days AS (
    SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS nth
    FROM (SELECT DISTINCT ingestion_date FROM product_snapshots)
), islands AS (
    SELECT *,
           nth - row_number() OVER (PARTITION BY ProductID, ProductName, Price ORDER BY nth)
               AS island
    FROM {{catalogue_entries}} JOIN days USING (ingestion_date)
), runs AS (
    SELECT ProductID, ProductName, Price, island, min(ingestion_date) AS valid_from,
           max(nth) + 1 AS after
    FROM islands
    GROUP BY ALL
)
SELECT ProductID, ProductName, Price::DOUBLE AS Price, valid_from, ingestion_date AS valid_to
FROM runs LEFT JOIN days ON nth = after
