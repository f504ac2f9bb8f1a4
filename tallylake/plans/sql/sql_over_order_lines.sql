WITH order_totals AS (
    SELECT year, month, OrderID, CustomerID, count(*) AS lines, sum(Revenue) AS total
    FROM {{exported_lines}}
    GROUP BY ALL
)
SELECT year, month, sum(lines)::BIGINT AS lines, count(*) AS orders,
       count(DISTINCT CustomerID) AS customers, sum(total)::DOUBLE / count(*) AS mean_order_revenue,
       max(total)::DOUBLE AS max_order_revenue
FROM order_totals
GROUP BY ALL
