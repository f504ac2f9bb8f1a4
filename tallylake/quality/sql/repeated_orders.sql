SELECT OrderID, file_name, line_no, CustomerID, min(OrderID) OVER same AS first_order_id,
       count(*) OVER same AS copies
FROM {{exported_orders}}
WINDOW same AS (PARTITION BY CustomerID, EmployeeID, date_text, ShipperID, products)
QUALIFY OrderID > first_order_id
