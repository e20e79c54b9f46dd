-- Collisions by weekday of the date and hour of the time text.
WITH t AS (
    SELECT dayname(CollisionDate) AS day_of_week,
           CASE WHEN contains(CollisionTime, ':')
                 AND regexp_matches(trim(split_part(CollisionTime, ':', 1)), '^[+-]?[0-9]+$')
                 AND TRY_CAST(trim(split_part(CollisionTime, ':', 1)) AS INTEGER) BETWEEN 0 AND 23
                THEN TRY_CAST(trim(split_part(CollisionTime, ':', 1)) AS INTEGER) END AS hour,
           NumberPersonsInjured
    FROM collisions
)
SELECT day_of_week, hour, count(*) AS collisions, coalesce(sum(NumberPersonsInjured), 0) AS persons_injured
FROM t GROUP BY day_of_week, hour
