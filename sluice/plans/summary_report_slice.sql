-- Re-aggregation of `summary` rows dated 2019-01-01 to 2019-06-30 per borough and payment label.
SELECT PickUpBorough, PaymentType, CAST(sum(TotalTripCount) AS BIGINT) AS TotalTripCount,
       CAST(sum(TotalTripAmount) AS DECIMAL(38,2)) AS TotalTripAmount
FROM summary WHERE PickUpDate BETWEEN DATE '2019-01-01' AND DATE '2019-06-30'
GROUP BY PickUpBorough, PaymentType
