WITH largest AS (
    SELECT medallion, hack_license, vendor_id, pickup_datetime, total_amount, month
    FROM fares WHERE isfinite(total_amount) AND total_amount <> 0
    QUALIFY row_number() OVER (
        PARTITION BY medallion, hack_license, vendor_id, pickup_datetime, sign(total_amount)
        ORDER BY abs(total_amount) DESC, month) = 1
)
SELECT medallion, hack_license, vendor_id, pickup_datetime,
       -refunded.total_amount AS refund, refunded.month AS refund_month,
       charged.total_amount AS charge, charged.month AS charge_month,
       CASE WHEN charge IS NULL THEN 'no_charge' WHEN refund < charge THEN 'partial'
            WHEN refund > charge THEN 'excess' ELSE 'full' END AS status
FROM (FROM largest WHERE total_amount < 0) refunded
LEFT JOIN (FROM largest WHERE total_amount > 0) charged
    USING (medallion, hack_license, vendor_id, pickup_datetime)
