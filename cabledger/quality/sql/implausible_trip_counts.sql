WITH judged AS (
    SELECT month, vendor_id,
           NOT valid_pickup AS position,
           trip_time_in_secs NOT BETWEEN 1 AND 21600 AS duration,
           isnan(trip_distance) OR trip_distance <= 0 OR trip_distance > 200 AS distance,
           NOT duration AND NOT distance
               AND trip_distance::DOUBLE * 3600 > 80 * trip_time_in_secs::BIGINT AS speed,
           abs(epoch_us(dropoff_datetime) - epoch_us(trip_end)) > 60000000 AS dropoff
    FROM trips
)
SELECT month, vendor_id, count(*) AS trips,
       count(*) FILTER (position) AS bad_position,
       count(*) FILTER (duration) AS bad_duration,
       count(*) FILTER (distance) AS bad_distance,
       count(*) FILTER (speed) AS too_fast,
       count(*) FILTER (dropoff) AS bad_dropoff,
       count(*) FILTER (position OR duration OR distance OR speed OR dropoff) AS implausible
FROM judged GROUP BY month, vendor_id
