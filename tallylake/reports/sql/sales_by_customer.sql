WITH lines AS {{exported_lines}},
gaps AS (
    SELECT CustomerID, date - lag(date) OVER (PARTITION BY CustomerID ORDER BY date) AS gap
    FROM (SELECT DISTINCT CustomerID, date FROM lines)
)
SELECT CustomerID, count(DISTINCT OrderID) AS orders, count(DISTINCT ProductID) AS products,
       sum(Revenue)::DOUBLE AS revenue, sum(Quantity)::BIGINT AS quantity,
       min(date) AS first_order, max(date) AS last_order,
       (SELECT median(gap) FROM gaps
        WHERE gaps.CustomerID IS NOT DISTINCT FROM lines.CustomerID) AS median_gap_days
FROM lines
GROUP BY CustomerID
