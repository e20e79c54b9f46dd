-- Daily trip summary by pickup date, payment label, pickup borough and zone,
-- written for DuckDB over the landed tables trip_records and taxi_zones.
WITH typed AS (
    SELECT
        CASE WHEN regexp_matches(substr(tpep_pickup_datetime, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN CAST(try_strptime(substr(tpep_pickup_datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS PickUpDate,
        CASE payment_type
             WHEN '1' THEN 'Credit card' WHEN '2' THEN 'Cash' WHEN '3' THEN 'No charge'
             WHEN '4' THEN 'Dispute' WHEN '5' THEN 'Unknown' WHEN '6' THEN 'Voided trip' END AS PaymentType,
        CASE WHEN regexp_matches(trim(PULocationID), '^[0-9]+$') THEN TRY_CAST(trim(PULocationID) AS INTEGER) END AS PULocationID,
        CASE WHEN regexp_matches(trim(passenger_count), '^[0-9]+$') THEN TRY_CAST(trim(passenger_count) AS INTEGER) END AS passenger_count,
        CASE WHEN regexp_matches(trim(trip_distance), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(trip_distance) AS DECIMAL(10,2)) END AS trip_distance,
        CASE WHEN regexp_matches(trim(tip_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(tip_amount) AS DECIMAL(10,2)) END AS tip_amount,
        CASE WHEN regexp_matches(trim(fare_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(fare_amount) AS DECIMAL(10,2)) END AS fare_amount,
        CASE WHEN regexp_matches(trim(total_amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(total_amount) AS DECIMAL(10,2)) END AS total_amount
    FROM trip_records
)
SELECT
    t.PickUpDate,
    z.Borough AS PickUpBorough,
    z.Zone AS PickUpZone,
    t.PaymentType,
    CAST(count(*) AS INTEGER) AS TotalTripCount,
    CAST(sum(t.passenger_count) AS INTEGER) AS TotalPassengerCount,
    CAST(sum(t.trip_distance) AS DECIMAL(38,2)) AS TotalDistanceTravelled,
    CAST(sum(t.tip_amount) AS DECIMAL(38,2)) AS TotalTipAmount,
    CAST(sum(t.fare_amount) AS DECIMAL(38,2)) AS TotalFareAmount,
    CAST(sum(t.total_amount) AS DECIMAL(38,2)) AS TotalTripAmount
FROM typed t
JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY t.PickUpDate, z.Borough, z.Zone, t.PaymentType
