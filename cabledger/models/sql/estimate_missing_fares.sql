WITH fitted AS (
    SELECT vendor_id, fare_amount::DOUBLE AS fare, trip_distance::DOUBLE AS miles,
           trip_time_in_secs / 60 AS minutes
    FROM rides
    WHERE trip_distance > 0 AND trip_distance <= 100 AND trip_time_in_secs BETWEEN 1 AND 21600
      AND fare_amount > 0 AND fare_amount <= 500
      AND isfinite(trip_distance) AND isfinite(fare_amount)
),
tariff AS (
    SELECT count(*) AS rides,
           var_pop(miles) * var_pop(minutes) - covar_pop(miles, minutes) ^ 2 AS determinant,
           (covar_pop(miles, fare) * var_pop(minutes)
               - covar_pop(minutes, fare) * covar_pop(miles, minutes)) / determinant AS per_mile,
           (covar_pop(minutes, fare) * var_pop(miles)
               - covar_pop(miles, fare) * covar_pop(miles, minutes)) / determinant AS per_minute,
           avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes) AS base_charge
    FROM fitted
    HAVING determinant > 1e-11 * var_pop(miles) * var_pop(minutes)
)
SELECT month, count(*) AS missing_trips,
       sum(base_charge + per_mile * trip_distance + per_minute * trip_time_in_secs / 60)
           AS estimated_fares
FROM timed_trips
ANTI JOIN fares USING (month, medallion, hack_license, vendor_id, pickup_datetime)
LEFT JOIN tariff ON true
WHERE trip_distance > 0 AND trip_distance <= 100 AND isfinite(trip_distance)
GROUP BY month
