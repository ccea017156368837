-- source: csv
WITH parsed AS (
    SELECT file_name, line_no, cells,
           ['medallion', 'hack_license', 'vendor_id', 'rate_code', 'store_and_fwd_flag',
            'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_time_in_secs',
            'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
            'dropoff_latitude'] AS names,
           [medallion IS NULL, hack_license IS NULL, vendor_id IS NULL, rate_code IS NULL,
            store_and_fwd_flag IS NULL, pickup_datetime IS NULL, dropoff_datetime IS NULL,
            passenger_count IS NULL, trip_time_in_secs IS NULL, trip_distance IS NULL,
            pickup_longitude IS NULL, pickup_latitude IS NULL, dropoff_longitude IS NULL,
            dropoff_latitude IS NULL] AS is_null,
           [1, 2, 3, 6, 9, 10, 11, 12] AS required
    FROM trip_lines
    UNION ALL
    SELECT file_name, line_no, cells,
           ['medallion', 'hack_license', 'vendor_id', 'pickup_datetime', 'payment_type',
            'fare_amount', 'surcharge', 'mta_tax', 'tip_amount', 'tolls_amount', 'total_amount'],
           [medallion IS NULL, hack_license IS NULL, vendor_id IS NULL, pickup_datetime IS NULL,
            payment_type IS NULL, fare_amount IS NULL, surcharge IS NULL, mta_tax IS NULL,
            tip_amount IS NULL, tolls_amount IS NULL, total_amount IS NULL],
           [1, 2, 3, 4, 6, 9, 11]
    FROM fare_lines
)
SELECT file_name, line_no, len(cells)::INTEGER AS cell_count,
       [name FOR name, i IN names IF is_null[i] AND cells[i] IS NOT NULL][1] AS first_bad_column,
       list_bool_or(list_select(is_null, required)) AS rejected
FROM parsed
WHERE cell_count <> len(names) OR first_bad_column IS NOT NULL
