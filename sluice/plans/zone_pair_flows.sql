-- Monthly trips and revenue between pickup and drop-off boroughs, over `curated`.
SELECT *, trips / sum(trips) OVER (PARTITION BY PickUpYearMonth) AS share_of_month FROM (
    SELECT PickUpYearMonth, PickUpLocationBorough, DropOffLocationBorough, count(*) AS trips,
           CAST(sum(TotalRideAmount) AS DECIMAL(38,2)) AS total_amount
    FROM curated GROUP BY ALL) f
