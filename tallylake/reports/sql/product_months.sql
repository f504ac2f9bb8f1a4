SELECT ProductID, year, month, sum(Revenue) AS earned, sum(Quantity)::BIGINT AS quantity
FROM {{exported_lines}}
WHERE ProductID IS NOT NULL
GROUP BY ALL
