-- Lines whose pickup month differs from their file's month, with the share of the file month.
WITH m AS (
    SELECT NULLIF(regexp_extract(source_file, 'trips/2019/([0-9]{2})/', 1), '') AS file_month,
           CASE WHEN regexp_matches(substr(tpep_pickup_datetime, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 AND try_strptime(substr(tpep_pickup_datetime, 1, 10), '%Y-%m-%d') IS NOT NULL
                THEN substr(tpep_pickup_datetime, 1, 7) END AS pickup_month
    FROM trip_records
), c AS (
    SELECT file_month, pickup_month, count(*) AS n, sum(count(*)) OVER (PARTITION BY file_month) AS month_lines
    FROM m GROUP BY file_month, pickup_month
)
SELECT file_month, pickup_month, n AS late_lines, n / month_lines AS share
FROM c WHERE pickup_month IS NULL OR pickup_month <> '2019-' || file_month
