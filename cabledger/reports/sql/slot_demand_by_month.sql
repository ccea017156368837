SELECT month, pickup_time, count(*) AS rides, count(DISTINCT hack_license) AS drivers,
       sum(total_amount::DOUBLE) AS revenue,
       avg(fare_amount::DOUBLE) AS avg_fare, avg(tip_amount::DOUBLE) AS avg_tip
FROM rides WHERE isfinite(fare_amount) AND isfinite(tip_amount) AND isfinite(total_amount)
GROUP BY month, pickup_time
