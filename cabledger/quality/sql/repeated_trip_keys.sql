SELECT month, medallion, hack_license, vendor_id, pickup_datetime,
       coalesce(t.n, 0) AS trip_rows, coalesce(f.n, 0) AS fare_rows,
       trip_rows * fare_rows AS merged_rows,
       coalesce(t.versions, 0) AS trip_versions, coalesce(f.versions, 0) AS fare_versions
FROM (SELECT month, medallion, hack_license, vendor_id, pickup_datetime, count(*) AS n,
             count(DISTINCT (trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude))
                 AS versions
      FROM trips GROUP BY ALL) AS t
FULL JOIN (SELECT month, medallion, hack_license, vendor_id, pickup_datetime, count(*) AS n,
                  count(DISTINCT (fare_amount, tip_amount, total_amount)) AS versions
           FROM fares GROUP BY ALL) AS f
    USING (month, medallion, hack_license, vendor_id, pickup_datetime)
WHERE t.n > 1 OR f.n > 1
