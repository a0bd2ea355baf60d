SELECT vendor_id, data_file_year, data_file_month, count(*) AS checked_rows,
       count(*) FILTER (gap > 0) AS over_rows, count(*) FILTER (gap < 0) AS under_rows,
       sum(gap)::DECIMAL(18, 2) AS net_gap, max(abs(gap))::DECIMAL(18, 2) AS largest_gap
FROM (
    SELECT *, total_amount - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, imp_surcharge,
                                       airport_fee]) AS gap
    FROM trip_records
)
WHERE gap IS NOT NULL
GROUP BY ALL
