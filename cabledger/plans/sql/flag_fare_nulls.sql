SELECT medallion, hack_license, vendor_id, pickup_datetime,
       fare_amount, tip_amount, total_amount, month, NOT complete AS to_drop
FROM all_fares
