SELECT from_x, from_y, to_x, to_y, (hour(pickup_datetime) // 6 * 6)::INTEGER AS from_hour,
       count(*) AS trips, coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
       median(trip_time_in_secs::DOUBLE) AS median_secs
FROM cell_trips WHERE trip_time_in_secs BETWEEN 1 AND 21600 GROUP BY ALL
