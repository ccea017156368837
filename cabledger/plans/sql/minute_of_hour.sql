SELECT pickup_datetime, minute(pickup_datetime)::INTEGER AS pickup_minute FROM raw_trips
