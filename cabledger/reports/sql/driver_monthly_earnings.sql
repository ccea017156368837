SELECT month, hack_license, count(*) AS rides, count(DISTINCT medallion) AS cabs,
       sum(fare_amount::DOUBLE) AS fares, sum(tip_amount::DOUBLE) AS tips,
       sum(trip_time_in_secs)::BIGINT AS metered_secs,
       (sum(fare_amount::DOUBLE) + sum(tip_amount::DOUBLE)) * 3600 / metered_secs
           AS earnings_per_hour,
       (rank() OVER (PARTITION BY month ORDER BY count(*) DESC))::INTEGER AS rides_rank
FROM rides
WHERE isfinite(fare_amount) AND isfinite(tip_amount) AND trip_time_in_secs BETWEEN 1 AND 21600
GROUP BY month, hack_license
