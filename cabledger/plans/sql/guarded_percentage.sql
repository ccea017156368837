SELECT file, month,
       coalesce(count(medallion) FILTER (NOT complete) / nullif(count(medallion), 0) * 100, 0.0)
           AS removed_pct,
       count(*) FILTER (NOT complete) / count(*) * 100 AS true_pct
FROM all_keys GROUP BY file, month
