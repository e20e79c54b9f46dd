-- Top ten pickup zones by revenue per month, ties kept, over `curated`.
SELECT PickUpYearMonth, rnk AS "rank", PickUpLocationID, PickUpLocationZone, revenue, trips FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY PickUpYearMonth ORDER BY revenue DESC) AS INTEGER) AS rnk FROM (
        SELECT PickUpYearMonth, PickUpLocationID, PickUpLocationZone,
               CAST(sum(TotalRideAmount) AS DECIMAL(38,2)) AS revenue, count(*) AS trips
        FROM curated GROUP BY ALL) g
    WHERE revenue IS NOT NULL) r
WHERE rnk <= 10
