WITH as_text AS (
    SELECT 'trip_data' AS file, month,
           ['medallion', 'hack_license', 'vendor_id', 'rate_code', 'store_and_fwd_flag',
            'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_time_in_secs',
            'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
            'dropoff_latitude'] AS names,
           [medallion::VARCHAR, hack_license::VARCHAR, vendor_id::VARCHAR, rate_code::VARCHAR,
            store_and_fwd_flag::VARCHAR, pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR,
            passenger_count::VARCHAR, trip_time_in_secs::VARCHAR, trip_distance::VARCHAR,
            pickup_longitude::VARCHAR, pickup_latitude::VARCHAR, dropoff_longitude::VARCHAR,
            dropoff_latitude::VARCHAR] AS cells,
           [1, 2, 3, 6, 9, 10, 11, 12] AS required_at, [10] AS floats_at
    FROM raw_trips
    UNION ALL
    SELECT 'trip_fare', month,
           ['medallion', 'hack_license', 'vendor_id', 'pickup_datetime', 'payment_type',
            'fare_amount', 'surcharge', 'mta_tax', 'tip_amount', 'tolls_amount', 'total_amount'],
           [medallion::VARCHAR, hack_license::VARCHAR, vendor_id::VARCHAR,
            pickup_datetime::VARCHAR, payment_type::VARCHAR, fare_amount::VARCHAR,
            surcharge::VARCHAR, mta_tax::VARCHAR, tip_amount::VARCHAR, tolls_amount::VARCHAR,
            total_amount::VARCHAR],
           [1, 2, 3, 4, 6, 9, 11], [6, 7, 8, 9, 10, 11]
    FROM raw_fares
),
single_cells AS (
    SELECT *, len(required_at) - list_count(list_select(cells, required_at)) AS lacking,
           generate_subscripts(names, 1) AS i
    FROM as_text
)
SELECT file, month, names[i] AS column_name, i IN required_at AS required,
       count(*) AS row_count,
       count(*) FILTER (cells[i] IS NULL) AS null_count,
       count(*) FILTER (i IN floats_at AND cells[i] LIKE '%nan') AS nan_count,
       count(*) FILTER (i IN required_at AND cells[i] IS NULL AND lacking = 1) AS sole_cause_count
FROM single_cells GROUP BY 1, 2, 3, 4
