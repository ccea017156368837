WITH RECURSIVE
pairs AS (SELECT DISTINCT 'c' || medallion AS cab, 'd' || hack_license AS licence FROM trips),
links AS (SELECT cab AS a, licence AS b FROM pairs UNION ALL SELECT licence, cab FROM pairs),
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT links.b, min(changed.label)
    FROM labels AS changed
    JOIN links ON links.a = changed.node
    JOIN recurring.labels AS known ON known.node = links.b AND changed.label < known.label
    GROUP BY links.b
)
SELECT if(node[1] = 'c', 'cab', 'driver') AS kind, node[2:] AS member, label[2:] AS fleet,
       count(*) FILTER (node[1] = 'c') OVER (PARTITION BY label) AS cabs,
       count(*) FILTER (node[1] = 'd') OVER (PARTITION BY label) AS drivers
FROM labels
