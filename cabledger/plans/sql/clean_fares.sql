SELECT * FROM clean_fare_table
