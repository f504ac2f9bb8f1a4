SELECT item.*, OrderDate::DATE AS date, year(OrderDate) AS year, month(OrderDate) AS month,
       CategoryID, SuppliersID, coalesce(listing.ProductName, '') AS ProductName,
       coalesce(listing.Price, 0) AS Price,
       Quantity::DECIMAL(20, 0) * coalesce(listing.Price, 0) AS Revenue
FROM {{exported_items}} AS item LEFT JOIN {{exported_catalogue}} AS listing USING (ProductID)
