WITH changes AS (
    SELECT month, medallion, unnest([pickup_datetime, trip_end]) AS moment, unnest([1, -1]) AS step
    FROM timed_trips
),
stretches AS (
    SELECT month, medallion, sum(sum(step)) OVER in_order AS under_way,
           epoch_us(lead(moment) OVER in_order) - epoch_us(moment) AS micros
    FROM changes GROUP BY month, medallion, moment
    WINDOW in_order AS (PARTITION BY month, medallion ORDER BY moment)
)
SELECT *
FROM (SELECT month, medallion, count(*) AS trips, count(DISTINCT hack_license) AS drivers,
             sum(trip_time_in_secs)::BIGINT AS metered_secs
      FROM timed_trips GROUP BY ALL)
JOIN (SELECT month, medallion, sum(micros) / 1e6 AS occupied_secs
      FROM stretches WHERE under_way > 0 GROUP BY ALL) USING (month, medallion)
