WITH days AS (
    SELECT DISTINCT ingestion_date AS day FROM product_snapshots
), dated AS (
    SELECT *, coalesce((SELECT max(day) FROM days WHERE day <= OrderDate::DATE),
                       (SELECT min(day) FROM days)) AS in_force
    FROM {{exported_items}}
), priced AS (
    SELECT *,
           (SELECT sum(price) FROM product_snapshots AS listing
            WHERE listing.productid = dated.ProductID AND ingestion_date = in_force) AS historic,
           (SELECT sum(price) FROM product_snapshots AS listing
            WHERE listing.productid = dated.ProductID
              AND ingestion_date = (SELECT max(day) FROM days)) AS latest
    FROM dated
)
SELECT year(OrderDate) AS year, month(OrderDate) AS month,
       coalesce(sum(Quantity * historic), 0)::DOUBLE AS historic_revenue,
       coalesce(sum(Quantity * latest), 0)::DOUBLE AS latest_revenue,
       sum(Quantity)::BIGINT AS quantity, count(*) - count(historic) AS unpriced_items
FROM priced
GROUP BY ALL
