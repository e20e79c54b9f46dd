-- Trips and mean fare per pickup zone and hour of day, over `curated`.
SELECT PickUpLocationID, PickUpLocationZone, hour(PickUpDateTime) AS pickup_hour, count(*) AS trips,
       avg(CAST(FareAmount AS DOUBLE)) AS avg_fare
FROM curated GROUP BY ALL
