-- uses: load_stations
SELECT landed.*,
    CASE WHEN stored.id IS NULL THEN 'added' WHEN landed = stored THEN 'unchanged' ELSE 'changed' END AS outcome,
    stored.stationname AS previous_name
FROM load_stations AS landed LEFT JOIN rail_stations AS stored ON landed.id = stored.id
UNION ALL
SELECT *, 'absent', stationname FROM rail_stations ANTI JOIN load_stations USING (id)
