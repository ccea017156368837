WITH measured AS (
    SELECT pickup_longitude, pickup_latitude, place_id, place, borough,
           ((pickup_longitude - longitude) * 76000000)::HUGEINT AS east,
           ((pickup_latitude - latitude) * 100000000)::HUGEINT AS north,
           east * east + north * north AS squared
    FROM (SELECT DISTINCT pickup_longitude, pickup_latitude FROM rides), places
    WHERE pickup_longitude BETWEEN -74.3 AND -73.6 AND pickup_latitude BETWEEN 40.4 AND 41.0
    QUALIFY row_number() OVER (PARTITION BY pickup_longitude, pickup_latitude
                               ORDER BY squared, place_id) = 1
)
SELECT month, medallion, hack_license, vendor_id, pickup_datetime, pickup_longitude,
       pickup_latitude, place_id, place, borough, 69 * sqrt(squared::DOUBLE) / 1e8 AS centre_miles
FROM rides LEFT JOIN measured USING (pickup_longitude, pickup_latitude)
