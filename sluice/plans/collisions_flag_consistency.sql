-- Collision rows whose recorded facts contradict each other, with the failed checks in order.
WITH c AS (
    SELECT UniqueKey, list_filter([
        CASE WHEN (IsFatalCollision = 1) <> (coalesce(NumberPersonsKilled, 0) > 0) THEN 'fatal_flag' END,
        CASE WHEN NumberPersonsInjured IS NOT NULL AND coalesce(NumberPedestriansInjured, 0) + coalesce(NumberCyclistInjured, 0)
                  + coalesce(NumberMotoristInjured, 0) <> NumberPersonsInjured THEN 'injured_parts' END,
        CASE WHEN NumberPersonsKilled IS NOT NULL AND coalesce(NumberPedestriansKilled, 0) + coalesce(NumberCyclistKilled, 0)
                  + coalesce(NumberMotoristKilled, 0) <> NumberPersonsKilled THEN 'killed_parts' END,
        CASE WHEN Latitude IS NULL OR Longitude IS NULL OR (Latitude = 0 AND Longitude = 0) THEN 'no_location' END,
        CASE WHEN CollisionDayOfWeek IS NOT NULL AND CollisionDayOfWeek <> dayname(CollisionDate) THEN 'weekday' END
    ], lambda x: x IS NOT NULL) AS failed_checks
    FROM collisions
)
SELECT UniqueKey, failed_checks FROM c WHERE len(failed_checks) > 0
