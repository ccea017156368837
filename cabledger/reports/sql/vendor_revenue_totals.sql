SELECT CASE WHEN month IS NULL AND vendor_id IS NULL THEN 'total'
            WHEN month IS NULL THEN 'vendor'
            WHEN vendor_id IS NULL THEN 'month'
            ELSE 'month_vendor' END AS level,
       month, vendor_id, count(*) AS rides, count(DISTINCT medallion) AS cabs,
       sum(total_amount::DOUBLE) AS revenue, sum(tip_amount::DOUBLE) AS tips
FROM rides WHERE isfinite(fare_amount) AND isfinite(tip_amount) AND isfinite(total_amount)
GROUP BY CUBE (month, vendor_id)
