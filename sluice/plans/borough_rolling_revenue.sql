-- Daily revenue per pickup borough and its trailing seven-day total, over `curated`.
SELECT PickUpLocationBorough, PickUpDate, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY PickUpLocationBorough ORDER BY PickUpDate
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS rolling_7d_revenue
FROM (SELECT PickUpLocationBorough, PickUpDate,
             CAST(coalesce(sum(TotalRideAmount), 0) AS DECIMAL(38,2)) AS daily_revenue
      FROM curated GROUP BY ALL) d
