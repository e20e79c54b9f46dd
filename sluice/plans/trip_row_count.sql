-- Number of raw trip lines.
SELECT count(*) AS row_count FROM trip_records
