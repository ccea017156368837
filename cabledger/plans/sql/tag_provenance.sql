SELECT file, month::VARCHAR AS file_number, medallion, hack_license, vendor_id, pickup_datetime,
       NOT complete AS to_drop
FROM all_keys
