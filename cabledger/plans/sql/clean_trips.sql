SELECT * FROM clean_trip_table
