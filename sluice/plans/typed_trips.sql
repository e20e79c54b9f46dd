-- Raw trip lines typed with the declared 17-field schema; unparseable values are NULL.
SELECT
    CASE WHEN regexp_matches(trim(VendorID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(VendorID) AS INTEGER) END AS VendorID,
    CASE WHEN regexp_matches(tpep_pickup_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(replace(tpep_pickup_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS tpep_pickup_datetime,
    CASE WHEN regexp_matches(tpep_dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(replace(tpep_dropoff_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS tpep_dropoff_datetime,
    CASE WHEN regexp_matches(trim(passenger_count), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(passenger_count) AS INTEGER) END AS passenger_count,
    CASE WHEN regexp_matches(trim(trip_distance), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
    CASE WHEN regexp_matches(trim(RatecodeID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(RatecodeID) AS INTEGER) END AS RatecodeID,
    store_and_fwd_flag,
    CASE WHEN regexp_matches(trim(PULocationID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(PULocationID) AS INTEGER) END AS PULocationID,
    CASE WHEN regexp_matches(trim(DOLocationID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(DOLocationID) AS INTEGER) END AS DOLocationID,
    CASE WHEN regexp_matches(trim(payment_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(payment_type) AS INTEGER) END AS payment_type,
    CASE WHEN regexp_matches(trim(fare_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS fare_amount,
    CASE WHEN regexp_matches(trim(extra), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(extra) AS DOUBLE) END AS extra,
    CASE WHEN regexp_matches(trim(mta_tax), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(mta_tax) AS DOUBLE) END AS mta_tax,
    CASE WHEN regexp_matches(trim(tip_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END AS tip_amount,
    CASE WHEN regexp_matches(trim(tolls_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(tolls_amount) AS DOUBLE) END AS tolls_amount,
    CASE WHEN regexp_matches(trim(improvement_surcharge), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(improvement_surcharge) AS DOUBLE) END AS improvement_surcharge,
    CASE WHEN regexp_matches(trim(total_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount
FROM trip_records
