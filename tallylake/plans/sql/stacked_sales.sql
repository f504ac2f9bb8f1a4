-- The five sales tables of `lines`, one below the other.
WITH keyed AS (
    SELECT Revenue, Quantity,
           OrderID::VARCHAR AS sales_per_order,
           strftime(OrderDate, '%Y-%m-%d') AS sales_by_day,
           strftime(OrderDate, '%Y-%m') AS sales_by_month,
           strftime(OrderDate, '%Y') AS sales_by_year,
           concat(ProductID, '|', ProductName) AS sales_by_product
    FROM lines
)
SELECT table_name, group_key, sum(Revenue)::DOUBLE AS revenue, sum(Quantity)::BIGINT AS quantity
FROM keyed UNPIVOT (group_key FOR table_name IN (
    sales_per_order, sales_by_day, sales_by_month, sales_by_year, sales_by_product))
GROUP BY ALL
