SELECT medallion, hack_license, vendor_id, pickup_datetime,
       trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude, month,
       NOT complete AS to_drop
FROM all_trips
