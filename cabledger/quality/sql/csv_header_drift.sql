-- source: csv
WITH headers AS (
    SELECT file_name, string_split(line_text, ',') AS found,
           if(feed = 'trip_data',
              ['medallion', 'hack_license', 'vendor_id', 'rate_code', 'store_and_fwd_flag',
               'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_time_in_secs',
               'trip_distance', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
               'dropoff_latitude'],
              ['medallion', 'hack_license', 'vendor_id', 'pickup_datetime', 'payment_type',
               'fare_amount', 'surcharge', 'mta_tax', 'tip_amount', 'tolls_amount',
               'total_amount']) AS expected,
           unnest(generate_series(1, greatest(len(found), len(expected))))::INTEGER AS position
    FROM feed_lines WHERE line_no = 1
)
SELECT file_name, position, expected[position] AS expected_name,
       trim(found[position], ' ') AS found_name
FROM headers
WHERE expected_name IS DISTINCT FROM
      translate(found_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
