SELECT t.month, t.medallion, t.hack_license, t.vendor_id, t.pickup_datetime,
       f.month AS fare_month, f.pickup_datetime AS fare_pickup_datetime, f.total_amount
FROM (FROM trips ANTI JOIN fares USING (month, medallion, hack_license, vendor_id, pickup_datetime)) AS t
JOIN (FROM fares ANTI JOIN trips USING (month, medallion, hack_license, vendor_id, pickup_datetime)) AS f
  ON lower(trim(t.medallion, ' ')) = lower(trim(f.medallion, ' '))
 AND lower(trim(t.hack_license, ' ')) = lower(trim(f.hack_license, ' '))
 AND lower(trim(t.vendor_id, ' ')) = lower(trim(f.vendor_id, ' '))
 AND abs(epoch_us(t.pickup_datetime) - epoch_us(f.pickup_datetime)) <= 60000000
QUALIFY row_number() OVER (
    PARTITION BY t.month, t.medallion, t.hack_license, t.vendor_id, t.pickup_datetime
    ORDER BY abs(epoch_us(t.pickup_datetime) - epoch_us(f.pickup_datetime)),
             f.pickup_datetime, f.month, f.total_amount DESC) = 1
