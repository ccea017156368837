WITH RECURSIVE
timed AS (FROM cell_trips WHERE trip_time_in_secs BETWEEN 1 AND 21600),
leg AS (
    SELECT from_x, from_y, to_x, to_y,
           list_sort(list(trip_time_in_secs))[(count(*) + 1) // 2] AS secs
    FROM timed WHERE from_x <> to_x OR from_y <> to_y GROUP BY from_x, from_y, to_x, to_y
),
best(cell_x, cell_y, route) USING KEY (cell_x, cell_y) AS (
    (SELECT from_x, from_y, [0, 0]::BIGINT[] FROM timed
     GROUP BY from_x, from_y ORDER BY count(*) DESC, from_x, from_y LIMIT 1)
    UNION ALL
    SELECT to_x, to_y, min([changed.route[1] + secs, changed.route[2] + 1])
    FROM best AS changed
    JOIN leg ON from_x = changed.cell_x AND from_y = changed.cell_y
    LEFT JOIN recurring.best AS known ON known.cell_x = to_x AND known.cell_y = to_y
    WHERE known.route IS NULL OR [changed.route[1] + secs, changed.route[2] + 1] < known.route
    GROUP BY to_x, to_y
)
SELECT cell_x, cell_y, route[1] AS travel_secs, route[2]::INTEGER AS legs FROM best
