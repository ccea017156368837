WITH partnered AS (
    SELECT own.*,
           (SELECT count(*) FROM all_keys AS other
            WHERE own.complete AND other.complete AND other.file <> own.file
              AND other.month = own.month AND other.medallion = own.medallion
              AND other.hack_license = own.hack_license AND other.vendor_id = own.vendor_id
              AND other.pickup_datetime = own.pickup_datetime) AS partners
    FROM all_keys AS own
)
SELECT file, month, count(*) AS raw_rows,
       count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (medallion IS NULL) AS unaudited_rows,
       count(*) FILTER (complete AND partners = 0) AS unmatched_rows,
       count(*) FILTER (partners > 0) AS matched_rows,
       sum(partners)::BIGINT AS merged_rows
FROM partnered GROUP BY file, month
