SELECT coalesce(nullif(upper(trim(payment_type, ' ')), ''), 'UNKNOWN') AS payment,
       list_max([miles FOR miles IN [0, 1, 2, 5, 10, 20] IF miles <= trip_distance]) AS from_miles,
       count(*) AS rides, count(*) FILTER (tip_amount > 0) AS tipped_rides,
       100 * sum(tip_amount::DOUBLE) / sum(fare_amount::DOUBLE) AS tip_pct
FROM rides
WHERE isfinite(trip_distance) AND trip_distance >= 0
  AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount)
GROUP BY 1, 2
