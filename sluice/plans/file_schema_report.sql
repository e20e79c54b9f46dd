-- Per landed file: declared columns absent on every line, and undeclared ones present.
SELECT source_file, count(*) AS line_count,
       list_filter([
           CASE WHEN count(VendorID) = 0 THEN 'VendorID' END,
           CASE WHEN count(tpep_pickup_datetime) = 0 THEN 'tpep_pickup_datetime' END,
           CASE WHEN count(tpep_dropoff_datetime) = 0 THEN 'tpep_dropoff_datetime' END,
           CASE WHEN count(passenger_count) = 0 THEN 'passenger_count' END,
           CASE WHEN count(trip_distance) = 0 THEN 'trip_distance' END,
           CASE WHEN count(RatecodeID) = 0 THEN 'RatecodeID' END,
           CASE WHEN count(store_and_fwd_flag) = 0 THEN 'store_and_fwd_flag' END,
           CASE WHEN count(PULocationID) = 0 THEN 'PULocationID' END,
           CASE WHEN count(DOLocationID) = 0 THEN 'DOLocationID' END,
           CASE WHEN count(payment_type) = 0 THEN 'payment_type' END,
           CASE WHEN count(fare_amount) = 0 THEN 'fare_amount' END,
           CASE WHEN count(extra) = 0 THEN 'extra' END,
           CASE WHEN count(mta_tax) = 0 THEN 'mta_tax' END,
           CASE WHEN count(tip_amount) = 0 THEN 'tip_amount' END,
           CASE WHEN count(tolls_amount) = 0 THEN 'tolls_amount' END,
           CASE WHEN count(improvement_surcharge) = 0 THEN 'improvement_surcharge' END,
           CASE WHEN count(total_amount) = 0 THEN 'total_amount' END,
           CASE WHEN count(congestion_surcharge) = 0 THEN 'congestion_surcharge' END
       ], lambda c: c IS NOT NULL) AS missing_columns,
       list_filter([CASE WHEN count(airport_fee) > 0 THEN 'airport_fee' END], lambda c: c IS NOT NULL) AS extra_columns
FROM trip_records GROUP BY source_file
