WITH dated AS (
    SELECT *, min(month) OVER (PARTITION BY medallion) AS cab_first_month,
           min(month) OVER (PARTITION BY hack_license) AS driver_first_month
    FROM rides
)
SELECT month, medallion, hack_license, vendor_id, pickup_datetime, trip_time_in_secs, trip_distance,
       pickup_longitude, pickup_latitude, fare_amount, tip_amount, total_amount,
       dense_rank() OVER (ORDER BY cab_first_month, medallion) AS cab_key, cab_first_month,
       dense_rank() OVER (ORDER BY driver_first_month, hack_license) AS driver_key,
       driver_first_month
FROM dated
