SELECT DISTINCT OrderID, ProductID FROM {{exported_items}} WHERE ProductID IS NOT NULL
