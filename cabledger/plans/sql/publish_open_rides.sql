WITH spots AS (
    SELECT *, date_trunc('hour', pickup_datetime) AS hour, date_trunc('day', pickup_datetime) AS day,
           date_trunc('month', pickup_datetime) AS calendar_month,
           floor(pickup_longitude * 100) AS x, floor(pickup_latitude * 100) AS y,
           floor(pickup_longitude * 10) AS wide_x, floor(pickup_latitude * 10) AS wide_y
    FROM rides
),
first_level AS (
    SELECT *, CASE WHEN NOT valid_pickup THEN 4
                   WHEN count(DISTINCT hack_license) OVER (PARTITION BY valid_pickup, hour, x, y) >= 5
                   THEN 1 END AS after_one
    FROM spots
),
second_level AS (
    SELECT *, coalesce(after_one, if(count(DISTINCT hack_license)
                  OVER (PARTITION BY after_one, day, x, y) >= 5, 2, NULL)) AS after_two
    FROM first_level
),
third_level AS (
    SELECT *, coalesce(after_two, if(count(DISTINCT hack_license)
                  OVER (PARTITION BY after_two, calendar_month, wide_x, wide_y) >= 5, 3, 4)) AS level
    FROM second_level
)
SELECT level, [hour, day, calendar_month][level]::TIMESTAMP AS period_start,
       [x, x, wide_x][level]::INTEGER AS cell_x, [y, y, wide_y][level]::INTEGER AS cell_y,
       trip_time_in_secs, trip_distance, fare_amount, tip_amount, total_amount
FROM third_level
