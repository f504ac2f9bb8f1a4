WITH resent AS (SELECT OrderID FROM {{repeated_orders}}),
reported AS (
    SELECT year, month, sum(Revenue) AS total,
           sum(if(OrderID IN (FROM resent), Revenue, 0)) AS again
    FROM {{exported_lines}}
    GROUP BY ALL
), clean AS (
    SELECT year(OrderDate) AS year, month(OrderDate) AS month,
           sum(Quantity::DECIMAL(20, 0) * coalesce(Price, 0)) AS once
    FROM {{exported_items}}
    ANTI JOIN resent USING (OrderID)
    LEFT JOIN (SELECT ProductID, max(Price) AS Price FROM {{exported_catalogue}} GROUP BY ALL)
         USING (ProductID)
    GROUP BY ALL
)
SELECT year, month, total::DOUBLE AS reported_revenue, again::DOUBLE AS from_resent_orders,
       (total - again - once)::DOUBLE AS from_repeated_ids, once::DOUBLE AS clean_revenue
FROM reported JOIN clean USING (year, month)
