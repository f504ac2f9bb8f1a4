SELECT ingestion_date, customerid AS CustomerID, employeeid AS EmployeeID, orderdate AS OrderDate,
       shipperid AS ShipperID, products, count(*) AS copies
FROM order_snapshots
GROUP BY ALL
