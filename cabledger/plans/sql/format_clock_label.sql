SELECT pickup_datetime, strftime(pickup_datetime, '%H:%M') AS clock_label FROM raw_trips
