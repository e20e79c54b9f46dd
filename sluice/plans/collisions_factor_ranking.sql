-- Contributing factors ranked by the number of collisions citing them.
WITH f AS (
    SELECT UniqueKey, IsFatalCollision, factor
    FROM collisions
    UNPIVOT (factor FOR slot IN (ContributingFactorVehicle1, ContributingFactorVehicle2, ContributingFactorVehicle3,
                                 ContributingFactorVehicle4, ContributingFactorVehicle5))
), g AS (
    SELECT factor, count(DISTINCT UniqueKey) AS collisions, count(*) AS vehicles,
           count(DISTINCT UniqueKey) FILTER (WHERE IsFatalCollision = 1) AS fatal_collisions
    FROM f WHERE factor IS NOT NULL GROUP BY factor
)
SELECT factor, collisions, vehicles, fatal_collisions,
       CAST(rank() OVER (ORDER BY collisions DESC) AS INTEGER) AS "rank"
FROM g
