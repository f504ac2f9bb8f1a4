WITH baskets AS (FROM order_snapshots)
SELECT ingestion_date, orderid AS OrderID, orderdate AS OrderDate, customerid AS CustomerID,
       unnest(items, recursive := true)
FROM {{with_basket_states}}
