-- The typed feeds, with each resent file in place of its first delivery.
raw_trips AS (
    SELECT * RENAME (file_number AS month)
    FROM (FROM trip_data WHERE file_number NOT IN (SELECT file_number FROM trip_resent)
          UNION ALL FROM trip_resent)
),
raw_fares AS (
    SELECT * RENAME (file_number AS month)
    FROM (FROM trip_fare WHERE file_number NOT IN (SELECT file_number FROM fare_resent)
          UNION ALL FROM fare_resent)
),
months AS (SELECT month FROM raw_trips UNION SELECT month FROM raw_fares)
