WITH daily AS (
    SELECT date, sum(Revenue) AS earned, sum(Quantity) AS units
    FROM {{exported_lines}} GROUP BY date
), calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily
)
SELECT date, coalesce(earned, 0)::DOUBLE AS revenue, coalesce(units, 0)::BIGINT AS quantity,
       avg(coalesce(earned, 0)) OVER (ORDER BY date ROWS 6 PRECEDING) AS mean_7_days,
       avg(coalesce(earned, 0)) OVER (ORDER BY date ROWS 27 PRECEDING) AS mean_28_days,
       (sum(coalesce(earned, 0)) OVER (PARTITION BY year(date) ORDER BY date))::DOUBLE
           AS year_to_date
FROM calendar LEFT JOIN daily USING (date)
