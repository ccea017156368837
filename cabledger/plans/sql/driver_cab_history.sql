WITH cabs AS (
    SELECT hack_license, pickup_datetime, min(medallion) AS medallion FROM trips GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY hack_license ORDER BY pickup_datetime)
              - row_number() OVER (PARTITION BY hack_license, medallion ORDER BY pickup_datetime) AS run
    FROM cabs
)
SELECT hack_license, medallion, min(pickup_datetime) AS valid_from,
       lead(min(pickup_datetime)) OVER (PARTITION BY hack_license ORDER BY min(pickup_datetime))
           AS valid_to,
       count(*) AS pickups
FROM runs GROUP BY hack_license, medallion, run
