SELECT *,
       max(trip_end) OVER (PARTITION BY medallion ORDER BY pickup_datetime
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
FROM (SELECT medallion, pickup_datetime, max(trip_end) AS trip_end FROM timed_trips GROUP BY ALL)
QUALIFY pickup_datetime < busy_until
