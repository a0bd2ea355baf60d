SELECT data_file_year, data_file_month,
       count(*) AS raw_rows,
       count(failed_test) AS invalid_rows,
       count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
       count(*) FILTER (reason IS NULL) AS kept_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS raw_amount,
       coalesce(sum(total_amount) FILTER (failed_test IS NOT NULL), 0)::DECIMAL(18, 2) AS invalid_amount,
       coalesce(sum(total_amount) FILTER (reason = 'duplicate'), 0)::DECIMAL(18, 2) AS duplicate_amount,
       coalesce(sum(total_amount) FILTER (reason IS NULL), 0)::DECIMAL(18, 2) AS kept_amount
FROM ${record_fates}
GROUP BY ALL
