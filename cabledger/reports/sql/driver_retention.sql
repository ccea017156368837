WITH cohorts AS (
    SELECT hack_license, date_trunc('month', min(pickup_datetime))::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM trips GROUP BY hack_license
)
SELECT cohort,
       (12 * (year(pickup_datetime) - year(cohort)) + month(pickup_datetime) - month(cohort))::INTEGER
           AS months_since,
       count(DISTINCT hack_license) AS active_drivers, cohort_size,
       100 * active_drivers / cohort_size AS retained_pct
FROM trips JOIN cohorts USING (hack_license)
GROUP BY 1, 2, 4
