WITH steps AS (
    SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
    FROM (SELECT DISTINCT ingestion_date FROM order_snapshots)
    QUALIFY previous_date IS NOT NULL
)
SELECT steps.ingestion_date, previous_date, CustomerID, EmployeeID, OrderDate, ShipperID, products,
       max(if(held.ingestion_date = previous_date, copies, 0)) AS copies_before,
       max(if(held.ingestion_date = steps.ingestion_date, copies, 0)) AS copies_after
FROM steps JOIN {{order_copies}} AS held
    ON held.ingestion_date IN (steps.ingestion_date, previous_date)
GROUP BY ALL
HAVING copies_before <> copies_after
