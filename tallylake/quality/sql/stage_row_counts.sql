WITH items AS {{exported_items}},
states AS (WITH baskets AS (FROM order_export) FROM {{with_basket_states}})
SELECT 'orders' AS stage, count(*) AS row_count FROM order_export
UNION ALL SELECT 'products', count(*) FROM product_export
UNION ALL SELECT 'malformed_baskets', count(*) FROM states WHERE state = 'malformed'
UNION ALL SELECT 'orders_without_items', count(*)
FROM order_export ANTI JOIN items USING (file_name, line_no)
UNION ALL SELECT 'items', count(*) FROM items
UNION ALL SELECT 'unmatched_items', count(*) FROM items ANTI JOIN product_export USING (ProductID)
UNION ALL SELECT 'order_lines', count(*) FROM items LEFT JOIN product_export USING (ProductID)
