WITH days AS (
    SELECT vendor_id, pickup_datetime::DATE AS pickup_date, count(*) AS rides,
           sum(total_amount::DOUBLE) AS revenue
    FROM rides WHERE isfinite(total_amount) GROUP BY ALL
)
SELECT today.vendor_id, today.pickup_date, today.rides, today.revenue,
       sum(past.revenue) FILTER (past.pickup_date > today.pickup_date - 7) AS revenue_7d,
       sum(past.revenue) AS revenue_to_date,
       coalesce(max(past.rides) FILTER (past.pickup_date = today.pickup_date - 7), 0)
           AS rides_week_before
FROM days AS today
JOIN days AS past ON past.vendor_id = today.vendor_id AND past.pickup_date <= today.pickup_date
GROUP BY 1, 2, 3, 4
