WITH placed AS (
    SELECT *, floor(pickup_longitude * 200)::INTEGER AS cell_x,
           floor(pickup_latitude * 200)::INTEGER AS cell_y,
           count(*) OVER (PARTITION BY cell_x, cell_y, pickup_time) AS slot_rides
    FROM rides WHERE valid_pickup AND isfinite(total_amount)
)
SELECT cell_x, cell_y, count(*) AS rides, count(DISTINCT hack_license) AS drivers,
       sum(total_amount::DOUBLE) AS revenue,
       first(pickup_time ORDER BY slot_rides DESC, pickup_time) AS peak_slot
FROM placed GROUP BY cell_x, cell_y
