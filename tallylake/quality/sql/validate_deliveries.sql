WITH records AS (
    SELECT run_id, 'orders' AS dataset, OrderDate IS NULL AS bad_date, bad_cells
    FROM {{delivered_orders}}
    UNION ALL
    SELECT run_id, 'products', false, bad_cells FROM {{delivered_products}}
), sizes AS (
    SELECT run_id, dataset, count(bad_cells) AS records, count(*) FILTER (bad_date) AS bad_dates,
           count(*) FILTER (bad_cells) AS bad_rows
    FROM (SELECT DISTINCT run_id, dataset FROM delivery_lines)
    LEFT JOIN records USING (run_id, dataset)
    GROUP BY ALL
), lacking AS (
    SELECT run_id,
           concat_ws(', ',
                     if(bool_and(list_contains(header, 'ProductID')), NULL, 'ProductID'),
                     if(bool_and(list_contains(header, 'ProductName')), NULL, 'ProductName'),
                     if(bool_and(list_contains(header, 'Price')), NULL, 'Price')) AS names
    FROM {{delivered_cells}}
    WHERE dataset = 'products'
    GROUP BY run_id
), report AS (
    SELECT run_id, max(records) FILTER (dataset = 'orders') AS order_rows,
           max(records) FILTER (dataset = 'products') AS product_rows,
           coalesce(sum(bad_dates), 0)::BIGINT AS bad_dates,
           coalesce(sum(bad_rows), 0)::BIGINT AS bad_rows,
           coalesce(max(names), '') AS missing_columns
    FROM delivery_runs LEFT JOIN sizes USING (run_id) LEFT JOIN lacking USING (run_id)
    GROUP BY run_id
)
SELECT *, CASE WHEN order_rows IS NULL THEN 'orders_missing'
               WHEN order_rows = 0 THEN 'orders_empty'
               WHEN bad_dates > 0 THEN 'invalid_date'
               WHEN product_rows = 0 THEN 'products_empty'
               WHEN missing_columns <> '' THEN 'missing_columns'
               WHEN bad_rows > 0 THEN 'bad_cells'
               ELSE 'accepted'
          END AS verdict
FROM report
