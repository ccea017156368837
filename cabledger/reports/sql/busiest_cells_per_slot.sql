WITH cells AS (
    SELECT pickup_time, floor(pickup_longitude * 200)::INTEGER AS cell_x,
           floor(pickup_latitude * 200)::INTEGER AS cell_y,
           count(*) AS rides, avg(total_amount::DOUBLE) AS avg_total
    FROM rides WHERE valid_pickup AND isfinite(total_amount) GROUP BY ALL
)
SELECT pickup_time,
       (row_number() OVER (PARTITION BY pickup_time ORDER BY rides DESC, cell_x, cell_y))::INTEGER
           AS place,
       cell_x, cell_y, rides, avg_total
FROM cells QUALIFY place <= 5
