WITH partners AS (
    SELECT * REPLACE (if(file = 'trip_data', 'trip_fare', 'trip_data') AS file) FROM all_keys
)
SELECT file, month, medallion, hack_license, vendor_id, pickup_datetime,
       CASE WHEN same_month THEN 'partner_incomplete'
            WHEN any_month THEN 'other_month'
            ELSE 'no_partner' END AS reason
FROM all_keys
ANTI JOIN (FROM partners WHERE complete)
    USING (file, month, medallion, hack_license, vendor_id, pickup_datetime)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (complete), true AS same_month FROM partners)
    USING (file, month, medallion, hack_license, vendor_id, pickup_datetime)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (month, complete), true AS any_month FROM partners WHERE complete)
    USING (file, medallion, hack_license, vendor_id, pickup_datetime)
WHERE complete
