-- The feeds parsed from their raw lines.
feed_lines AS (
    SELECT *, CAST(regexp_extract(file_name, '[0-9]+') AS INTEGER) AS month
    FROM (SELECT 'trip_data' AS feed, * FROM trip_csv UNION ALL SELECT 'trip_fare', * FROM fare_csv)
    WHERE regexp_full_match(file_name, feed || '_[0-9]{1,9}\.csv')
),
-- Cells lose their quotes, and an empty one is null. DuckDB would turn a fraction into an
-- integer and apply a zone offset, so these are ruled out before the cast.
csv_cells AS (
    SELECT feed, file_name, line_no, month,
           [nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS cells,
           [TRY_CAST(if(regexp_full_match(cell, '[+-]?[0-9]+'), cell, NULL) AS INTEGER)
            FOR cell IN cells] AS ints,
           [TRY_CAST(if(regexp_full_match(cell, '[0-9-]{10}([ T][0-9:]{8})?'), cell, NULL)
                     AS TIMESTAMP)
            FOR cell IN cells] AS times
    FROM feed_lines
    WHERE line_no > 1 AND trim(line_text) <> ''
),
trip_lines AS (
    SELECT cells[1] AS medallion, cells[2] AS hack_license, cells[3] AS vendor_id,
           ints[4] AS rate_code, cells[5] AS store_and_fwd_flag,
           times[6] AS pickup_datetime, times[7] AS dropoff_datetime,
           ints[8] AS passenger_count, ints[9] AS trip_time_in_secs,
           TRY_CAST(cells[10] AS FLOAT) AS trip_distance,
           TRY_CAST(cells[11] AS DECIMAL(9, 6)) AS pickup_longitude,
           TRY_CAST(cells[12] AS DECIMAL(9, 6)) AS pickup_latitude,
           TRY_CAST(cells[13] AS DECIMAL(9, 6)) AS dropoff_longitude,
           TRY_CAST(cells[14] AS DECIMAL(9, 6)) AS dropoff_latitude,
           month, file_name, line_no, cells
    FROM csv_cells WHERE feed = 'trip_data'
),
fare_lines AS (
    SELECT cells[1] AS medallion, cells[2] AS hack_license, cells[3] AS vendor_id,
           times[4] AS pickup_datetime, cells[5] AS payment_type,
           TRY_CAST(cells[6] AS FLOAT) AS fare_amount,
           TRY_CAST(cells[7] AS FLOAT) AS surcharge,
           TRY_CAST(cells[8] AS FLOAT) AS mta_tax,
           TRY_CAST(cells[9] AS FLOAT) AS tip_amount,
           TRY_CAST(cells[10] AS FLOAT) AS tolls_amount,
           TRY_CAST(cells[11] AS FLOAT) AS total_amount,
           month, file_name, line_no, cells
    FROM csv_cells WHERE feed = 'trip_fare'
),
raw_trips AS (SELECT * EXCLUDE (file_name, line_no, cells) FROM trip_lines),
raw_fares AS (SELECT * EXCLUDE (file_name, line_no, cells) FROM fare_lines),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month))) AS INTEGER) AS month
    FROM feed_lines WHERE feed = 'trip_data'
)
