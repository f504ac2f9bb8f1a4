WITH baskets AS {{delivered_orders}}
SELECT run_id, file_name, line_no, OrderID,
       CASE WHEN OrderDate IS NULL THEN 'invalid_date'
            WHEN bad_cells THEN 'bad_cells'
            WHEN state = 'faulty' THEN 'faulty_basket'
            WHEN state = 'malformed' THEN 'malformed_basket'
       END AS reason,
       line_text
FROM {{with_basket_states}}
WHERE reason IS NOT NULL
