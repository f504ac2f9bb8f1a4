WITH refreshes AS (
    SELECT age, day,
           (SELECT max(ingestion_date) FROM product_snapshots WHERE ingestion_date <= day)
               AS priced_on
    FROM (SELECT unnest(['old', 'new']) AS age,
        unnest([min(ingestion_date), max(ingestion_date)]) AS day
          FROM order_snapshots)
), pairings AS (
    SELECT book.day AS ingestion_date, prices.priced_on AS catalogue_date,
           book.age || ' at ' || prices.age AS scenario
    FROM refreshes AS book, refreshes AS prices
), months AS (
    SELECT year, month, sum(if(scenario = 'old at old', Revenue, 0)) AS was,
           sum(if(scenario = 'new at old', Revenue, 0)) AS midway,
           sum(if(scenario = 'new at new', Revenue, 0)) AS became
    FROM {{snapshot_lines}}
    GROUP BY ALL
)
SELECT year, month, was::DOUBLE AS revenue_before, became::DOUBLE AS revenue_after,
       (midway - was)::DOUBLE AS order_effect, (became - midway)::DOUBLE AS catalogue_effect
FROM months
