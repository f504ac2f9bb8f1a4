WITH months AS (
    SELECT *, year * 12 + month AS nth FROM {{product_months}}
), compared AS (
    SELECT this.*, coalesce(last_month.earned, 0) AS month_ago,
           coalesce(last_year.earned, 0) AS year_ago
    FROM months AS this
    LEFT JOIN months AS last_month
        ON last_month.ProductID = this.ProductID AND last_month.nth = this.nth - 1
    LEFT JOIN months AS last_year
        ON last_year.ProductID = this.ProductID AND last_year.nth = this.nth - 12
)
SELECT ProductID, year, month, earned::DOUBLE AS revenue,
       month_ago::DOUBLE AS previous_month_revenue,
       year_ago::DOUBLE AS previous_year_revenue,
       CASE WHEN month_ago > 0 THEN (earned - month_ago)::DOUBLE / month_ago END AS month_growth,
       CASE WHEN year_ago > 0 THEN (earned - year_ago)::DOUBLE / year_ago END AS year_growth
FROM compared
