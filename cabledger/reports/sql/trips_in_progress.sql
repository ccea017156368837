SELECT instant, count(*) AS trips, count(DISTINCT medallion) AS cabs,
       count(DISTINCT hack_license) AS drivers
FROM (SELECT medallion, hack_license, pickup_datetime, trip_end,
             unnest(generate_series(date_trunc('hour', pickup_datetime), trip_end,
                                    INTERVAL 15 MINUTE)) AS instant
      FROM timed_trips)
WHERE pickup_datetime <= instant AND instant < trip_end
GROUP BY instant
