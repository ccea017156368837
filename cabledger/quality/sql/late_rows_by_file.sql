SELECT file, month, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS row_count,
       (((month - month(pickup_month)) % 12 + 12) % 12)::INTEGER AS months_late,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY file, month) AS row_pct
FROM all_keys WHERE pickup_datetime IS NOT NULL
GROUP BY file, month, pickup_month
