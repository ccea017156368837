SELECT pickup_datetime, date_trunc('hour', pickup_datetime) AS hour_start FROM raw_trips
