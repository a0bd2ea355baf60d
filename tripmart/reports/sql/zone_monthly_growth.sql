WITH months AS (
    SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY revenue DESC))::INT AS revenue_rank
    FROM (
        SELECT pickup_location_id AS zone_id, make_date(pickup_year, pickup_month, 1) AS month_start,
               sum(total_amount::DECIMAL(12, 2))::DECIMAL(18, 2) AS revenue
        FROM ${fct_trips}
        GROUP BY ALL
    )
)
SELECT months.*, months.revenue::DOUBLE / last_month.revenue::DOUBLE AS vs_last_month,
       months.revenue::DOUBLE / last_year.revenue::DOUBLE AS vs_last_year,
       last_month.revenue_rank - months.revenue_rank AS rank_gain
FROM months
LEFT JOIN months AS last_month
       ON last_month.zone_id = months.zone_id AND last_month.month_start = months.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
       ON last_year.zone_id = months.zone_id AND last_year.month_start = months.month_start - INTERVAL 1 YEAR
