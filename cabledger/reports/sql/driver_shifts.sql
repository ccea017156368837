WITH worked AS (
    SELECT hack_license, medallion, pickup_datetime, trip_end, total_amount,
           max(trip_end) OVER (PARTITION BY hack_license ORDER BY pickup_datetime
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
               AS ended
    FROM rides WHERE trip_time_in_secs BETWEEN 0 AND 21600 AND isfinite(total_amount)
),
assigned AS (
    SELECT *,
           max(pickup_datetime) FILTER (ended IS NULL OR pickup_datetime > ended + INTERVAL 4 HOUR)
               OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift_start
    FROM worked
)
SELECT hack_license, shift_start, max(trip_end) AS shift_end, count(*) AS rides,
       count(DISTINCT medallion) AS cabs, sum(total_amount::DOUBLE) AS revenue
FROM assigned GROUP BY hack_license, shift_start
