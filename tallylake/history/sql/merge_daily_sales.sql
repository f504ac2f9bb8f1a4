WITH pairings AS (
    SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS nth,
           (SELECT max(ingestion_date) FROM product_snapshots) AS catalogue_date
    FROM (SELECT DISTINCT ingestion_date FROM order_snapshots)
), rebuilt AS (
    SELECT ingestion_date, nth, OrderDate::DATE AS date, sum(Revenue) AS revenue,
           sum(Quantity) AS quantity
    FROM {{snapshot_lines}}
    GROUP BY ALL
), changes AS (
    SELECT date, max(ingestion_date) AS changed_on
    FROM rebuilt ANTI JOIN (SELECT nth + 1 AS nth, date, revenue, quantity FROM rebuilt)
         USING (nth, date, revenue, quantity)
    GROUP BY date
)
SELECT date, revenue::DOUBLE AS revenue, quantity::BIGINT AS quantity, changed_on
FROM rebuilt JOIN changes USING (date)
WHERE nth = (SELECT max(nth) FROM pairings)
