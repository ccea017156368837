SELECT * EXCLUDE (pickup_time), false AS to_drop FROM clean_trip_table
