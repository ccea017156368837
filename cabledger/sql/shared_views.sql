-- Every trip, with whether it is complete, its slot and its metered end.
all_trips AS (
    SELECT *,
           medallion IS NOT NULL AND hack_license IS NOT NULL AND vendor_id IS NOT NULL
               AND pickup_datetime IS NOT NULL AND trip_time_in_secs IS NOT NULL
               AND trip_distance IS NOT NULL AND pickup_longitude IS NOT NULL
               AND pickup_latitude IS NOT NULL AS complete,
           CASE WHEN minute(pickup_datetime) <= 7 THEN 0
                WHEN minute(pickup_datetime) <= 20 THEN 15
                WHEN minute(pickup_datetime) <= 35 THEN 30
                WHEN minute(pickup_datetime) <= 50 THEN 45
                WHEN minute(pickup_datetime) <= 59 THEN 60 END AS offset_minutes,
           date_trunc('hour', pickup_datetime) + to_minutes(offset_minutes) AS slot_start,
           strftime(slot_start, '%H:%M') AS pickup_time,
           pickup_datetime + to_seconds(trip_time_in_secs) AS trip_end,
           pickup_longitude <> 0 AND abs(pickup_longitude) <= 180
               AND pickup_latitude <> 0 AND abs(pickup_latitude) <= 90 AS valid_pickup,
           dropoff_longitude <> 0 AND abs(dropoff_longitude) <= 180
               AND dropoff_latitude <> 0 AND abs(dropoff_latitude) <= 90 AS valid_dropoff
    FROM raw_trips
),
all_fares AS (
    SELECT *,
           medallion IS NOT NULL AND hack_license IS NOT NULL AND vendor_id IS NOT NULL
               AND pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL
               AND tip_amount IS NOT NULL AND total_amount IS NOT NULL AS complete
    FROM raw_fares
),
-- The keys of both feeds' rows in one table.
all_keys AS (
    SELECT 'trip_data' AS file, month, medallion, hack_license, vendor_id, pickup_datetime, complete
    FROM all_trips
    UNION ALL
    SELECT 'trip_fare', month, medallion, hack_license, vendor_id, pickup_datetime, complete
    FROM all_fares
),
trips AS (SELECT * EXCLUDE (complete) FROM all_trips WHERE complete),
fares AS (SELECT * EXCLUDE (complete) FROM all_fares WHERE complete),
timed_trips AS (FROM trips WHERE trip_time_in_secs BETWEEN 1 AND 21600),
rides AS (FROM trips JOIN fares USING (month, medallion, hack_license, vendor_id, pickup_datetime)),
-- The trips between two valid points, with the district cells of both.
cell_trips AS (
    SELECT *,
           floor(pickup_longitude * 100)::INTEGER AS from_x,
           floor(pickup_latitude * 100)::INTEGER AS from_y,
           floor(dropoff_longitude * 100)::INTEGER AS to_x,
           floor(dropoff_latitude * 100)::INTEGER AS to_y
    FROM trips WHERE valid_pickup AND valid_dropoff
),
-- The published tables.
clean_trip_table AS (
    SELECT medallion, hack_license, vendor_id, pickup_datetime, trip_time_in_secs, trip_distance,
           pickup_longitude, pickup_latitude, pickup_time, month
    FROM trips
),
clean_fare_table AS (
    SELECT medallion, hack_license, vendor_id, pickup_datetime, fare_amount, tip_amount,
           total_amount, false AS to_drop, month
    FROM fares
),
merged_table AS (
    SELECT medallion, hack_license, vendor_id, pickup_datetime, trip_time_in_secs, trip_distance,
           pickup_longitude, pickup_latitude, pickup_time, fare_amount, tip_amount, total_amount,
           month
    FROM rides
),
-- The audit of the files that have rows, and that of every feed and month.
file_audit AS (
    SELECT file, month::VARCHAR AS file_number,
           count(medallion) AS total_rows,
           count(medallion) FILTER (NOT complete) AS rows_removed,
           if(rows_removed = 0, 0.0, rows_removed / total_rows * 100) AS removed_pct
    FROM all_keys GROUP BY file, month
),
audit_table AS (
    SELECT file, file_number, coalesce(total_rows, 0) AS total_rows,
           coalesce(rows_removed, 0) AS rows_removed, coalesce(removed_pct, 0.0) AS removed_pct
    FROM (SELECT unnest(['trip_data', 'trip_fare']) AS file, month::VARCHAR AS file_number
          FROM months)
    LEFT JOIN file_audit USING (file, file_number)
),
usable_files AS (
    SELECT file_path, part.base AS base, part.feed AS feed,
           TRY_CAST(part.number AS INTEGER) AS month, size_bytes
    FROM (SELECT *,
                 regexp_extract(file_path,
                     '(?s)^(.+)/original_dataset/(trip_data|trip_fare)/(\w+)_([0-9]{1,9})\.csv$',
                     ['base', 'feed', 'name', 'number']) AS part
          FROM feed_files)
    WHERE size_bytes > 0 AND part.base <> '' AND part.name = part.feed
)
