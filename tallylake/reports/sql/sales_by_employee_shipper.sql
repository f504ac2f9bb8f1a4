SELECT ['pair', 'employee', 'shipper', 'total'][grouping(EmployeeID, ShipperID) + 1] AS level,
       EmployeeID, ShipperID, count(DISTINCT OrderID) AS orders,
       coalesce(sum(Revenue), 0)::DOUBLE AS revenue, coalesce(sum(Quantity), 0)::BIGINT AS quantity
FROM {{exported_lines}}
GROUP BY CUBE (EmployeeID, ShipperID)
