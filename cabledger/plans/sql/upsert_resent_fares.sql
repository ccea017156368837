WITH changes AS (
    SELECT * FROM (
        SELECT medallion, hack_license, vendor_id, pickup_datetime, fare_amount, tip_amount, total_amount,
               file_number AS month
        FROM fare_resent
    ) WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, true AS resent FROM changes
UNION ALL
SELECT medallion, hack_license, vendor_id, pickup_datetime, fare_amount, tip_amount, total_amount,
       month, false
FROM fares ANTI JOIN changes USING (month, medallion, hack_license, vendor_id, pickup_datetime)
