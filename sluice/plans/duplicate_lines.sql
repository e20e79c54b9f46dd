-- Trips found on more than one line, with the first line by file then line number.
SELECT min({'f': source_file, 'l': line_no}).f AS kept_file,
       min({'f': source_file, 'l': line_no}).l AS kept_line,
       count(*) AS copies
FROM trip_records
GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount
HAVING count(*) > 1
