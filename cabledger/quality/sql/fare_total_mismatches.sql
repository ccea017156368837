SELECT month, medallion, hack_license, vendor_id, pickup_datetime, total_amount,
       fare_amount::DOUBLE + surcharge::DOUBLE + mta_tax::DOUBLE + tip_amount::DOUBLE
           + tolls_amount::DOUBLE AS component_sum
FROM raw_fares
WHERE isfinite(component_sum) AND isfinite(total_amount)
  AND abs(total_amount::DOUBLE - component_sum) > 0.005
