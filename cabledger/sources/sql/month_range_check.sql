WITH expected AS (
    SELECT base, unnest(generate_series(min(month), max(month)))::INTEGER AS month
    FROM usable_files WHERE feed = 'trip_data' GROUP BY base
),
counted AS (
    SELECT base, month,
           count(*) FILTER (feed = 'trip_data') AS trip_files,
           count(*) FILTER (feed = 'trip_fare') AS fare_files,
           CASE WHEN trip_files = 0 OR fare_files = 0 THEN 'missing'
                WHEN trip_files > 1 OR fare_files > 1 THEN 'ambiguous'
                ELSE 'ok' END AS status
    FROM expected LEFT JOIN usable_files USING (base, month)
    GROUP BY base, month
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY base) AS base_ready FROM counted
