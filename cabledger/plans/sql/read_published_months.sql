SELECT * FROM merged_table WHERE month IN (6, 7, 8, 40)
