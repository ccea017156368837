SELECT year(pickup_datetime)::INTEGER AS pickup_year,
       month(pickup_datetime)::INTEGER AS pickup_month,
       count(*) AS rides,
       count(*) FILTER (month <> month(pickup_datetime)) AS moved_rides,
       count(DISTINCT month) AS source_files,
       min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM rides GROUP BY 1, 2
