WITH located AS MATERIALIZED (
    SELECT row_number() OVER () AS id, month, hack_license, epoch_us(pickup_datetime) AS micros,
           pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
    FROM trips
    WHERE pickup_longitude <> 0 AND pickup_latitude <> 0
      AND dropoff_longitude <> 0 AND dropoff_latitude <> 0
),
partnered AS (
    SELECT DISTINCT a.id
    FROM located AS a
    JOIN (SELECT *, micros // 300000000 + unnest([-1, 0, 1]) AS period FROM located) AS b
      ON a.micros // 300000000 = b.period
    WHERE a.hack_license <> b.hack_license AND abs(a.micros - b.micros) <= 300000000
      AND abs(a.pickup_longitude - b.pickup_longitude) <= 0.01
      AND abs(a.pickup_latitude - b.pickup_latitude) <= 0.01
      AND abs(a.dropoff_longitude - b.dropoff_longitude) <= 0.01
      AND abs(a.dropoff_latitude - b.dropoff_latitude) <= 0.01
)
SELECT month, count(*) AS trips, count(partnered.id) AS poolable,
       100 * count(partnered.id) / count(*) AS poolable_pct
FROM located LEFT JOIN partnered ON located.id = partnered.id
GROUP BY month
