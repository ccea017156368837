SELECT DISTINCT pickup_datetime, minute(pickup_datetime)::INTEGER AS pickup_minute,
       date_trunc('hour', pickup_datetime) AS hour_start, offset_minutes, slot_start, pickup_time
FROM all_trips WHERE pickup_datetime IS NOT NULL
