WITH days AS (
    SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS nth
    FROM (SELECT DISTINCT ingestion_date FROM order_snapshots)
), islands AS (
    SELECT *, nth - row_number() OVER (
                  PARTITION BY CustomerID, EmployeeID, OrderDate, ShipperID, products, copies
                  ORDER BY nth) AS island
    FROM {{order_copies}} JOIN days USING (ingestion_date)
), runs AS (
    SELECT * EXCLUDE (ingestion_date, nth), min(ingestion_date) AS valid_from, max(nth) + 1 AS after
    FROM islands
    GROUP BY ALL
)
SELECT runs.* EXCLUDE (island, after), ingestion_date AS valid_to
FROM runs LEFT JOIN days ON nth = after
