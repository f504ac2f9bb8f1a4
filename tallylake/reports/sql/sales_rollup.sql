SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
                                       ELSE 'total' END AS level,
       year, month, day, coalesce(sum(Revenue), 0)::DOUBLE AS revenue,
       coalesce(sum(Quantity), 0)::BIGINT AS quantity, count(DISTINCT OrderID) AS orders,
       count(DISTINCT CustomerID) AS customers
FROM (SELECT *, day(OrderDate) AS day FROM {{exported_lines}})
GROUP BY ROLLUP (year, month, day)
