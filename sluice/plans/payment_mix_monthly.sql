-- Monthly counts per payment label, other (no label) and total, over `curated`.
SELECT PickUpYearMonth,
       count(*) FILTER (WHERE PaymentTypeDescription = 'Credit card') AS credit_card,
       count(*) FILTER (WHERE PaymentTypeDescription = 'Cash') AS cash,
       count(*) FILTER (WHERE PaymentTypeDescription = 'No charge') AS no_charge,
       count(*) FILTER (WHERE PaymentTypeDescription = 'Dispute') AS dispute,
       count(*) FILTER (WHERE PaymentTypeDescription = 'Unknown') AS unknown,
       count(*) FILTER (WHERE PaymentTypeDescription = 'Voided trip') AS voided_trip,
       count(*) FILTER (WHERE PaymentTypeDescription IS NULL) AS other,
       count(*) AS total
FROM curated GROUP BY PickUpYearMonth
