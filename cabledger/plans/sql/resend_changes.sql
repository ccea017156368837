WITH parts AS (
    SELECT 'trip_data' AS file, file_number, 'first' AS part FROM trip_data
    UNION ALL SELECT 'trip_data', file_number, 'resent' FROM trip_resent
    UNION ALL SELECT 'trip_data', file_number, 'both' FROM (FROM trip_data INTERSECT ALL FROM trip_resent)
    UNION ALL SELECT 'trip_fare', file_number, 'first' FROM trip_fare
    UNION ALL SELECT 'trip_fare', file_number, 'resent' FROM fare_resent
    UNION ALL SELECT 'trip_fare', file_number, 'both' FROM (FROM trip_fare INTERSECT ALL FROM fare_resent)
)
SELECT file, file_number AS month,
       count(*) FILTER (part = 'first') AS first_rows,
       count(*) FILTER (part = 'resent') AS resent_rows,
       count(*) FILTER (part = 'both') AS unchanged_rows,
       first_rows - unchanged_rows AS removed_rows,
       resent_rows - unchanged_rows AS added_rows
FROM parts GROUP BY file, file_number HAVING resent_rows > 0
