SELECT year(OrderDate) AS year, month(OrderDate) AS month,
       coalesce(sum(Quantity * Price::DECIMAL(38, 4)), 0)::DOUBLE AS revenue,
       coalesce(sum(Quantity * Price::DECIMAL(38, 4)) FILTER (NOT listed), 0)::DOUBLE
           AS delisted_revenue,
       count(*) - count(Price) AS unpriced_items
FROM {{exported_items}} LEFT JOIN {{upsert_catalogue}} USING (ProductID)
GROUP BY ALL
