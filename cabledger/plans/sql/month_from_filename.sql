SELECT file, file_name, count(*) AS lines,
       TRY_CAST(regexp_extract(file_name, '^' || file || '_([0-9]{1,9})\.csv$', 1) AS INTEGER)
           AS month
FROM (SELECT 'trip_data' AS file, file_name FROM trip_csv
      UNION ALL SELECT 'trip_fare', file_name FROM fare_csv)
GROUP BY file, file_name
