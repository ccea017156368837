FROM clean_fare_table WHERE month IN (1, 2, 3)
