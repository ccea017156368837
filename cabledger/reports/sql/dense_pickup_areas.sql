WITH RECURSIVE
dense AS (
    SELECT floor(pickup_longitude * 500)::INTEGER AS cell_x,
           floor(pickup_latitude * 500)::INTEGER AS cell_y, count(*) AS pickups
    FROM trips WHERE valid_pickup GROUP BY 1, 2
    QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
),
reached(cell_x, cell_y, x, y, n) AS (
    SELECT cell_x, cell_y, cell_x, cell_y, pickups FROM dense
    UNION
    SELECT reached.cell_x, reached.cell_y, dense.cell_x, dense.cell_y, dense.pickups
    FROM reached JOIN dense ON abs(dense.cell_x - x) <= 1 AND abs(dense.cell_y - y) <= 1
)
SELECT cell_x, cell_y, pickups, first(x ORDER BY x, y) AS area_x, first(y ORDER BY x, y) AS area_y,
       count(*) AS area_cells, sum(n)::BIGINT AS area_pickups
FROM dense JOIN reached USING (cell_x, cell_y)
GROUP BY cell_x, cell_y, pickups
