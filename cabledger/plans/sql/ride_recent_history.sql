WITH placed AS (
    SELECT *, if(valid_pickup, floor(pickup_longitude * 100), NULL) AS cell_x,
           if(valid_pickup, floor(pickup_latitude * 100), NULL) AS cell_y
    FROM rides
),
history AS (
    SELECT hack_license, cell_x, cell_y, trip_end, fare_amount::DOUBLE AS fare
    FROM placed WHERE trip_time_in_secs BETWEEN 1 AND 21600 AND isfinite(fare_amount)
)
SELECT month, medallion, hack_license, vendor_id, pickup_datetime, pickup_longitude,
       pickup_latitude, fare_amount, driver_rides_30d, driver_avg_fare_30d,
       if(valid_pickup, last_hour, NULL) AS cell_rides_1h, cell_avg_fare_7d
FROM placed r,
     (SELECT count(*) AS driver_rides_30d, avg(fare) AS driver_avg_fare_30d
      FROM history h
      WHERE h.hack_license = r.hack_license AND h.trip_end < r.pickup_datetime
        AND h.trip_end >= r.pickup_datetime - INTERVAL 30 DAY),
     (SELECT count(*) FILTER (h.trip_end >= r.pickup_datetime - INTERVAL 1 HOUR) AS last_hour,
             avg(fare) AS cell_avg_fare_7d
      FROM history h
      WHERE h.cell_x = r.cell_x AND h.cell_y = r.cell_y AND h.trip_end < r.pickup_datetime
        AND h.trip_end >= r.pickup_datetime - INTERVAL 7 DAY)
