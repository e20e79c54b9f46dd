-- Typed trips with more than six passengers and a total above 50, over `typed`.
SELECT tpep_pickup_datetime, passenger_count, total_amount
FROM typed WHERE passenger_count > 6 AND total_amount > 50.0
