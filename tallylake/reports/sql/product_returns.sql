SELECT ProductID, sum(greatest(Quantity, 0))::BIGINT AS sold,
       sum(greatest(-Quantity, 0))::BIGINT AS returned,
       sum(if(Quantity < 0, -Revenue, 0))::DOUBLE AS refunded,
       returned / nullif(sold, 0) AS return_rate
FROM {{exported_lines}}
WHERE ProductID IS NOT NULL
GROUP BY ProductID
HAVING returned > 0
