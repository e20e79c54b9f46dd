-- Curated 2019 trips (23 columns), written for DuckDB over trip_records and taxi_zones.
WITH typed AS (
    SELECT
        CASE WHEN regexp_matches(trim(VendorID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(VendorID) AS INTEGER) END AS VendorID,
        CASE WHEN regexp_matches(tpep_pickup_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(replace(tpep_pickup_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS PickUpDateTime,
        CASE WHEN regexp_matches(tpep_dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(replace(tpep_dropoff_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS DropOffDateTime,
        CASE WHEN regexp_matches(trim(passenger_count), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(passenger_count) AS INTEGER) END AS PassengerCount,
        CASE WHEN regexp_matches(trim(trip_distance), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS TripDistance,
        CASE WHEN regexp_matches(trim(PULocationID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(PULocationID) AS INTEGER) END AS PickUpLocationID,
        CASE WHEN regexp_matches(trim(DOLocationID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(DOLocationID) AS INTEGER) END AS DropOffLocationID,
        CASE WHEN regexp_matches(trim(payment_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(payment_type) AS INTEGER) END AS PaymentTypeID,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
    FROM trip_records
),
money AS (
    SELECT * EXCLUDE (fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount),
        [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount] AS amounts
    FROM typed
    WHERE PassengerCount > 0 AND year(PickUpDateTime) = 2019
),
cleaned AS (
    SELECT * EXCLUDE (amounts),
        list_transform(amounts, lambda a:
            CASE WHEN regexp_matches(trim(a), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                 THEN CASE WHEN TRY_CAST(trim(a) AS DECIMAL(38,2)) < 0 THEN 0.00
                           WHEN TRY_CAST(trim(a) AS DECIMAL(38,2)) > 999999.99 THEN NULL
                           ELSE TRY_CAST(trim(a) AS DECIMAL(38,2)) END END) AS m
    FROM money
)
SELECT
    c.VendorID,
    CAST(c.PickUpDateTime AS DATE) AS PickUpDate,
    strftime(c.PickUpDateTime, '%Y-%m') AS PickUpYearMonth,
    c.PickUpDateTime,
    CAST(c.DropOffDateTime AS DATE) AS DropOffDate,
    c.DropOffDateTime,
    c.PassengerCount,
    c.TripDistance,
    c.PickUpLocationID,
    pu.Zone AS PickUpLocationZone,
    pu.Borough AS PickUpLocationBorough,
    c.DropOffLocationID,
    dz.Zone AS DropOffLocationZone,
    dz.Borough AS DropOffLocationBorough,
    c.PaymentTypeID,
    CASE c.PaymentTypeID WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS PaymentTypeDescription,
    CAST(c.m[1] AS DECIMAL(8,2)) AS FareAmount,
    CAST(c.m[2] AS DECIMAL(8,2)) AS ExtraAmount,
    CAST(c.m[3] AS DECIMAL(8,2)) AS MTATaxAmount,
    CAST(c.m[4] AS DECIMAL(8,2)) AS TipAmount,
    CAST(c.m[5] AS DECIMAL(8,2)) AS TollsAmount,
    CAST(c.m[6] AS DECIMAL(8,2)) AS ImprovementSurchargeAmount,
    CAST(c.m[7] AS DECIMAL(8,2)) AS TotalRideAmount
FROM cleaned c
JOIN taxi_zones pu ON c.PickUpLocationID = pu.LocationID
JOIN taxi_zones dz ON c.DropOffLocationID = dz.LocationID
