WITH measured AS (
    SELECT 'trip_data' AS file, month, vendor_id,
           unnest(['trip_time_in_secs', 'trip_distance']) AS measure,
           unnest([trip_time_in_secs::DOUBLE, trip_distance::DOUBLE]) AS value,
           unnest([30, 0.25]) AS first_limit
    FROM trips
    UNION ALL
    SELECT 'trip_fare', month, vendor_id, unnest(['fare_amount', 'tip_amount', 'total_amount']),
           unnest([fare_amount, tip_amount, total_amount]), unnest([1, 0.25, 1])
    FROM fares
),
histogram AS (
    SELECT file, month, vendor_id, measure,
           (value > 0)::INTEGER + len([n FOR n IN range(10) IF value > first_limit * 2 ^ n]) AS bin,
           count(*) AS row_count
    FROM measured GROUP BY ALL
),
compared AS (
    SELECT own.file, own.month, own.vendor_id, own.measure, own.row_count,
           own.row_count / sum(other.row_count) FILTER (other.month = own.month) AS here,
           sum(if(other.month <> own.month AND other.bin = own.bin, other.row_count, 0))
               / sum(other.row_count) FILTER (other.month <> own.month) AS elsewhere
    FROM histogram own JOIN histogram other USING (vendor_id, measure)
    GROUP BY own.file, own.month, own.vendor_id, own.measure, own.bin, own.row_count
)
SELECT file, month, vendor_id, measure, sum(row_count)::BIGINT AS row_count,
       100 * sum(if(here < elsewhere, 0, here - elsewhere)) AS shifted_pct
FROM compared GROUP BY file, month, vendor_id, measure
