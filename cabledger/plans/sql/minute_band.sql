SELECT pickup_datetime, offset_minutes FROM all_trips
