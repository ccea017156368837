SELECT pickup_datetime, slot_start FROM all_trips
