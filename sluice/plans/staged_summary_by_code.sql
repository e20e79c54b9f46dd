-- Daily trip summary grouped by the integer payment code (decoded afterwards), for DuckDB.
WITH staged AS (
    SELECT
        CASE WHEN regexp_matches(tpep_pickup_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(replace(tpep_pickup_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS pickup,
        CASE WHEN regexp_matches(trim(PULocationID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(PULocationID) AS INTEGER) END AS PULocationID,
        CASE WHEN regexp_matches(trim(passenger_count), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(passenger_count) AS INTEGER) END AS passenger_count,
        CASE WHEN regexp_matches(trim(payment_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(payment_type) AS INTEGER) END AS payment_type,
        CASE WHEN regexp_matches(trim(trip_distance), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(trip_distance) AS DECIMAL(10,2)) END AS trip_distance,
        CASE WHEN regexp_matches(trim(tip_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(tip_amount) AS DECIMAL(10,2)) END AS tip_amount,
        CASE WHEN regexp_matches(trim(fare_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(fare_amount) AS DECIMAL(10,2)) END AS fare_amount,
        CASE WHEN regexp_matches(trim(total_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(total_amount) AS DECIMAL(10,2)) END AS total_amount
    FROM trip_records
)
SELECT CAST(s.pickup AS DATE) AS PickUpDate, z.Borough AS PickUpBorough, z.Zone AS PickUpZone,
       CASE s.payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS PaymentType,
       CAST(count(*) AS INTEGER) AS TotalTripCount,
       CAST(sum(s.passenger_count) AS INTEGER) AS TotalPassengerCount,
       CAST(sum(s.trip_distance) AS DECIMAL(38,2)) AS TotalDistanceTravelled,
       CAST(sum(s.tip_amount) AS DECIMAL(38,2)) AS TotalTipAmount,
       CAST(sum(s.fare_amount) AS DECIMAL(38,2)) AS TotalFareAmount,
       CAST(sum(s.total_amount) AS DECIMAL(38,2)) AS TotalTripAmount
FROM staged s JOIN taxi_zones z ON s.PULocationID = z.LocationID
GROUP BY CAST(s.pickup AS DATE), z.Borough, z.Zone, s.payment_type
