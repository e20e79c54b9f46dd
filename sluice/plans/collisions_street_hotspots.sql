-- Streets (normalised on-street names) with rank up to twenty by collisions.
WITH s AS (
    SELECT upper(trim(regexp_replace(OnStreetName, '\s+', ' ', 'g'))) AS street, NumberPersonsInjured
    FROM collisions
), g AS (
    SELECT street, count(*) AS collisions, coalesce(sum(NumberPersonsInjured), 0) AS persons_injured
    FROM s WHERE street IS NOT NULL AND street <> '' GROUP BY street
)
SELECT * FROM (
    SELECT street, collisions, persons_injured, CAST(rank() OVER (ORDER BY collisions DESC) AS INTEGER) AS "rank" FROM g
) r WHERE "rank" <= 20
