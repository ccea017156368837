-- The typed feeds as first delivered.
raw_trips AS (SELECT * RENAME (file_number AS month) FROM trip_data),
raw_fares AS (SELECT * RENAME (file_number AS month) FROM trip_fare),
months AS (SELECT month FROM raw_trips UNION SELECT month FROM raw_fares)
