WITH waited AS (
    SELECT floor(d.dropoff_longitude * 100)::INTEGER AS cell_x,
           floor(d.dropoff_latitude * 100)::INTEGER AS cell_y,
           (epoch_us(p.pickup_datetime) - epoch_us(d.dropoff_datetime)) / 1e6 AS secs,
           if(secs <= 7200, secs, NULL) AS wait
    FROM (FROM all_trips
          WHERE hack_license IS NOT NULL AND dropoff_datetime IS NOT NULL AND valid_dropoff) AS d
    ASOF LEFT JOIN (SELECT hack_license, pickup_datetime FROM raw_trips
                    WHERE pickup_datetime IS NOT NULL) AS p
      ON d.hack_license = p.hack_license AND d.dropoff_datetime < p.pickup_datetime
)
SELECT cell_x, cell_y, count(*) AS dropoffs, count(wait) AS waits, avg(wait) AS avg_wait_secs,
       median(wait) AS median_wait_secs
FROM waited GROUP BY cell_x, cell_y
