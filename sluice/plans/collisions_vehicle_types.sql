-- Vehicles per normalised vehicle type and borough, with the collisions involved.
WITH v AS (
    SELECT UniqueKey, Borough, upper(trim(regexp_replace(vehicle, '\s+', ' ', 'g'))) AS vehicle_type
    FROM collisions
    UNPIVOT (vehicle FOR slot IN (VehicleTypeCode1, VehicleTypeCode2, VehicleTypeCode3, VehicleTypeCode4, VehicleTypeCode5))
)
SELECT vehicle_type, Borough, count(*) AS vehicles, count(DISTINCT UniqueKey) AS collisions
FROM v WHERE vehicle_type <> '' GROUP BY vehicle_type, Borough
