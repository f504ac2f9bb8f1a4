SELECT OrderID, OrderDate, CustomerID, ProductID, Quantity FROM {{exported_items}}
