-- Tip over fare of credit-card trips per month and pickup borough, over `curated`.
SELECT PickUpYearMonth, PickUpLocationBorough, count(*) AS trips,
       CASE WHEN sum(FareAmount) <> 0 THEN CAST(sum(TipAmount) AS DOUBLE) / CAST(sum(FareAmount) AS DOUBLE) END AS tip_rate
FROM curated WHERE PaymentTypeID = 1 GROUP BY PickUpYearMonth, PickUpLocationBorough
