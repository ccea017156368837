SELECT pickup_time, count(*) AS rides,
       quantile_cont(total_amount::DOUBLE, 0.10) AS p10,
       quantile_cont(total_amount::DOUBLE, 0.50) AS p50,
       quantile_cont(total_amount::DOUBLE, 0.90) AS p90,
       quantile_cont(total_amount::DOUBLE, 0.99) AS p99
FROM rides WHERE isfinite(total_amount) GROUP BY pickup_time
