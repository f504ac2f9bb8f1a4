SELECT date, sum(Revenue)::DOUBLE AS revenue, sum(Quantity)::BIGINT AS quantity
FROM {{exported_lines}}
GROUP BY ALL
