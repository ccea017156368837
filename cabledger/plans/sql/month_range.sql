SELECT base, unnest(generate_series(min(month), max(month)))::INTEGER AS month
FROM usable_files WHERE feed = 'trip_data' GROUP BY base
