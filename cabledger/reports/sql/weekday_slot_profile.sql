WITH dated AS (SELECT slot_start, pickup_time, count(*) AS n FROM rides GROUP BY ALL),
calendar AS (
    SELECT isodow(day)::INTEGER AS weekday, count(*) AS days
    FROM (SELECT unnest(generate_series(min(slot_start)::DATE, max(slot_start)::DATE,
                                        INTERVAL 1 DAY)) AS day
          FROM dated)
    GROUP BY ALL
)
SELECT weekday, pickup_time, sum(n)::BIGINT AS rides, days, sum(n) / days AS rides_per_day,
       max(n) AS max_rides
FROM dated JOIN calendar ON weekday = isodow(slot_start)
GROUP BY weekday, pickup_time, days
