SELECT year, month,
       row_number() OVER (PARTITION BY year, month ORDER BY earned DESC, ProductID) AS rank,
       ProductID, earned::DOUBLE AS revenue, quantity,
       earned::DOUBLE / nullif(sum(earned) OVER (PARTITION BY year, month), 0) AS revenue_share
FROM {{product_months}}
QUALIFY rank <= 10
