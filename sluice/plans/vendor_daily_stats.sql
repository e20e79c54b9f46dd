-- Daily trips, passengers, distance, revenue and mean trip minutes per vendor, over `curated`.
SELECT PickUpDate, VendorID, count(*) AS trips, sum(PassengerCount) AS passengers,
       sum(TripDistance) AS distance, CAST(sum(TotalRideAmount) AS DECIMAL(38,2)) AS revenue,
       avg(date_diff('second', PickUpDateTime, DropOffDateTime) / 60.0) AS avg_trip_minutes
FROM curated GROUP BY PickUpDate, VendorID
