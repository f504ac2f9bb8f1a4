WITH members AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY CustomerID))::DATE AS cohort
    FROM {{exported_lines}}
    WHERE CustomerID IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT CustomerID) AS cohort_size FROM members GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, date) AS months_since,
       count(DISTINCT CustomerID) AS customers,
       cohort_size, count(DISTINCT CustomerID) / cohort_size AS retention,
       sum(Revenue)::DOUBLE AS revenue
FROM members JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
