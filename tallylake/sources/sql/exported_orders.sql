WITH undated AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS OrderID, file_name, line_no,
           customerid AS CustomerID, employeeid AS EmployeeID, orderdate AS date_text,
           shipperid AS ShipperID, products
    FROM order_export
)
FROM {{with_order_dates}}
