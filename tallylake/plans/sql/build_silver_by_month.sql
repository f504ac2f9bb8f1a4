SELECT year, month, count(*) AS lines, count(DISTINCT OrderID) AS orders,
       sum(Revenue)::DOUBLE AS revenue, sum(Quantity)::BIGINT AS quantity
FROM {{exported_lines}}
GROUP BY ALL
