WITH vendors AS (
    SELECT medallion, min(vendor_id) AS sole_vendor FROM all_trips
    GROUP BY medallion HAVING count(DISTINCT vendor_id) = 1
),
mended_trips AS (
    SELECT month, medallion, hack_license, coalesce(t.vendor_id, sole_vendor) AS vendor_id,
           coalesce(t.pickup_datetime,
                    if(t.trip_time_in_secs BETWEEN 1 AND 21600,
                       dropoff_datetime - to_seconds(t.trip_time_in_secs), NULL)) AS pickup_datetime,
           coalesce(t.trip_time_in_secs,
                    if(secs BETWEEN 1 AND 21600, secs, NULL))::INTEGER AS trip_time_in_secs,
           trip_distance, pickup_longitude, pickup_latitude, complete
    FROM (SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS secs FROM all_trips) t
    LEFT JOIN vendors USING (medallion)
),
amounts AS (
    SELECT *, [fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount] AS six,
           len(list_filter(six, lambda a: isfinite(a))) = 5 AS solvable,
           list_sum(six[:5]::DOUBLE[]) AS parts,
           round(coalesce(total_amount - parts, parts), 2)::FLOAT AS missing
    FROM all_fares
),
mended_fares AS (
    SELECT month, medallion, hack_license, coalesce(f.vendor_id, sole_vendor) AS vendor_id,
           pickup_datetime,
           coalesce(f.fare_amount, if(solvable, missing, NULL)) AS fare_amount,
           coalesce(f.tip_amount, if(solvable, missing, NULL)) AS tip_amount,
           coalesce(f.total_amount, if(solvable, missing, NULL)) AS total_amount, complete
    FROM amounts f LEFT JOIN vendors USING (medallion)
)
FROM (
    SELECT medallion, hack_license, vendor_id, pickup_datetime, trip_time_in_secs, trip_distance,
           pickup_longitude, pickup_latitude, fare_amount, tip_amount, total_amount, month,
           NOT (t.complete AND f.complete) AS repaired
    FROM mended_trips t
    JOIN mended_fares f USING (month, medallion, hack_license, vendor_id, pickup_datetime)
)
WHERE COLUMNS(*) IS NOT NULL
