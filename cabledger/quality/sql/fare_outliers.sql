WITH banded AS (
    SELECT month, medallion, hack_license, vendor_id, pickup_datetime, trip_distance, fare_amount,
           floor(least(trip_distance, 30))::INTEGER AS mile_band
    FROM rides WHERE isfinite(fare_amount) AND isfinite(trip_distance) AND trip_distance > 0
),
quartiles AS (
    SELECT mile_band, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
    FROM (SELECT mile_band, list_sort(list(fare_amount::DOUBLE)) AS sorted FROM banded GROUP BY ALL)
)
SELECT * FROM banded JOIN quartiles USING (mile_band)
WHERE fare_amount < q1 - 3 * (q3 - q1) OR fare_amount > q3 + 3 * (q3 - q1)
