-- Typed trips picked up on 2019-04-07 with more than five passengers, over `typed`.
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, tpep_dropoff_datetime, passenger_count, total_amount
FROM typed WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2019-04-07' AND passenger_count > 5
