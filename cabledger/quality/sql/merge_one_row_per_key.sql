SELECT * FROM merged_table
QUALIFY row_number() OVER (
    PARTITION BY month, medallion, hack_license, vendor_id, pickup_datetime
    ORDER BY trip_time_in_secs DESC, trip_distance DESC, pickup_longitude DESC,
             pickup_latitude DESC, total_amount DESC, fare_amount DESC, tip_amount DESC) = 1
