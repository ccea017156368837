-- source: latest
SELECT * FROM merged_table
