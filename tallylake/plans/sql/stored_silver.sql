-- Silver for the one row of `pairings`; nothing if its orders hold a faulty basket.
SELECT OrderID, OrderDate, CustomerID, ProductID, ProductName, Quantity, Price::DOUBLE AS Price,
       Revenue::DOUBLE AS Revenue
FROM {{snapshot_lines}}
WHERE ingestion_date NOT IN (SELECT ingestion_date FROM {{basket_audit}} WHERE state = 'faulty')
