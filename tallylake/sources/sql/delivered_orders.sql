WITH named AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY file_name, line_no) AS OrderID,
           list_transform(['CustomerID', 'EmployeeID', 'ShipperID'],
                          lambda name: cells[list_position(header, name)]) AS id_texts,
           cells[list_position(header, 'OrderDate')] AS date_text,
           cells[list_position(header, 'products')] AS products
    FROM {{delivered_cells}}
    WHERE dataset = 'orders' AND is_record
), undated AS (
    SELECT *, list_transform(id_texts, lambda id:
                  if(regexp_full_match(id, ' *[+-]?\d+ *'), try_cast(id AS BIGINT), NULL)) AS ids
    FROM named
)
SELECT run_id, file_name, line_no, line_text, OrderID, ids[1] AS CustomerID, ids[2] AS EmployeeID,
       OrderDate, ids[3] AS ShipperID, products,
       len(cells) > len(header) OR list_count(ids) < list_count(id_texts) AS bad_cells
FROM {{with_order_dates}}
