-- Lines per integer payment code with its label, for DuckDB over trip_records.
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS PaymentType,
       count(*) AS TotalRideCount
FROM (SELECT CASE WHEN regexp_matches(trim(payment_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(payment_type) AS INTEGER) END AS payment_type
      FROM trip_records) t
GROUP BY payment_type
ORDER BY TotalRideCount DESC
