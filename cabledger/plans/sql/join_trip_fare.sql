SELECT month, medallion, hack_license, vendor_id, pickup_datetime,
       rate_code, store_and_fwd_flag, dropoff_datetime, passenger_count, trip_time_in_secs,
       trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
FROM rides
