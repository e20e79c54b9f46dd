-- Collision measures per borough for dates 2012-07-01 to 2019-12-31, for DuckDB over collisions.
SELECT Borough, count(*) AS collisions,
       coalesce(sum(NumberPersonsInjured), 0) AS persons_injured,
       coalesce(sum(NumberPersonsKilled), 0) AS persons_killed,
       count(*) FILTER (WHERE IsFatalCollision = 1) AS fatal_collisions
FROM collisions WHERE CollisionDate BETWEEN DATE '2012-07-01' AND DATE '2019-12-31'
GROUP BY Borough
