-- The daily table of the fact rows in `fact`.
WITH grouped AS (SELECT *, pickup_date AS grp FROM fact)
SELECT grp AS pickup_date, year(grp)::INT AS pickup_year, month(grp)::INT AS pickup_month,
       * EXCLUDE (grp, revenue_per_mile)
FROM ${group_measures}
ORDER BY grp
