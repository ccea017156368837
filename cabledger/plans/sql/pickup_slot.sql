SELECT pickup_datetime, pickup_time FROM all_trips
