-- The one row that counts for each product in each catalogue snapshot.
SELECT ingestion_date, productid AS ProductID, productname AS ProductName, price AS Price
FROM product_snapshots
WHERE productid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ingestion_date, productid
                           ORDER BY price DESC NULLS LAST, productname DESC NULLS LAST) = 1
