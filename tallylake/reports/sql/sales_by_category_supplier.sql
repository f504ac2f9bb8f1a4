SELECT year, CategoryID, SuppliersID, count(DISTINCT ProductID) AS products,
       sum(Revenue)::DOUBLE AS revenue, sum(Quantity)::BIGINT AS quantity,
       sum(line.Revenue)::DOUBLE
           / nullif(sum(sum(line.Revenue)) OVER (PARTITION BY year, CategoryID), 0)
               AS category_share
FROM {{exported_lines}} AS line
GROUP BY year, CategoryID, SuppliersID
