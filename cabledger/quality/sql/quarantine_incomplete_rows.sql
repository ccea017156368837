WITH rejected AS (
    SELECT 'trip_data' AS file, month, medallion, hack_license, vendor_id, pickup_datetime,
           ['medallion', 'hack_license', 'vendor_id', 'pickup_datetime', 'trip_time_in_secs',
            'trip_distance', 'pickup_longitude', 'pickup_latitude'] AS names,
           [medallion IS NULL, hack_license IS NULL, vendor_id IS NULL, pickup_datetime IS NULL,
            trip_time_in_secs IS NULL, trip_distance IS NULL, pickup_longitude IS NULL,
            pickup_latitude IS NULL] AS is_null
    FROM all_trips WHERE NOT complete
    UNION ALL
    SELECT 'trip_fare', month, medallion, hack_license, vendor_id, pickup_datetime,
           ['medallion', 'hack_license', 'vendor_id', 'pickup_datetime', 'fare_amount',
            'tip_amount', 'total_amount'],
           [medallion IS NULL, hack_license IS NULL, vendor_id IS NULL, pickup_datetime IS NULL,
            fare_amount IS NULL, tip_amount IS NULL, total_amount IS NULL]
    FROM all_fares WHERE NOT complete
)
SELECT * EXCLUDE (names, is_null),
       array_to_string(list_where(names, is_null), ',') AS missing_columns,
       medallion IS NOT NULL AS in_audit
FROM rejected
