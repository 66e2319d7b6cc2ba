-- uses: load_connections as rail_connections, load_reports as crowding_reports, hop_distances
-- How often a full load stores each row.
SELECT *, count(*) AS n FROM (
    SELECT 'connection' AS table_name, route AS vehicle, departuredate AS traveldate, to_json(stored)::TEXT AS content
    FROM rail_connections AS stored
    UNION ALL SELECT 'occupancy', vehicle, traveldate, to_json(stored) FROM crowding_reports AS stored
    UNION ALL SELECT 'distance', vehicle, traveldate, to_json(stored) FROM hop_distances AS stored
)
GROUP BY ALL
