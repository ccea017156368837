WITH delivered AS (
    SELECT 'trip_data' AS file, file_number, resent,
           medallion IS NULL OR hack_license IS NULL OR vendor_id IS NULL
               OR pickup_datetime IS NULL OR trip_time_in_secs IS NULL OR trip_distance IS NULL
               OR pickup_longitude IS NULL OR pickup_latitude IS NULL AS removed
    FROM (SELECT *, false AS resent FROM trip_data UNION ALL SELECT *, true FROM trip_resent)
    UNION ALL
    SELECT 'trip_fare', file_number, resent,
           medallion IS NULL OR hack_license IS NULL OR vendor_id IS NULL
               OR pickup_datetime IS NULL OR fare_amount IS NULL OR tip_amount IS NULL
               OR total_amount IS NULL
    FROM (SELECT *, false AS resent FROM trip_fare UNION ALL SELECT *, true FROM fare_resent)
),
files AS (
    SELECT file, file_number::VARCHAR AS file_number, count(*) AS total_rows,
           count(*) FILTER (removed) AS rows_removed,
           rows_removed / total_rows * 100 AS removed_pct, resent
    FROM delivered GROUP BY file, file_number, resent
),
usual AS (SELECT file, median(total_rows) AS usual_rows FROM files WHERE NOT resent GROUP BY file)
SELECT *,
       CASE WHEN removed_pct > 10 THEN 'heavy_loss'
            WHEN total_rows < usual_rows / 2 THEN 'short'
            WHEN total_rows > usual_rows * 2 THEN 'long'
            ELSE 'ok' END AS verdict
FROM files LEFT JOIN usual USING (file)
