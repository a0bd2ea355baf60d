SELECT * EXCLUDE (airport_fee)
FROM trip_records
WHERE data_file_year = 2023
