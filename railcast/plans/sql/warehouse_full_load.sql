-- uses: load_connections as rail_connections, load_reports as crowding_reports, load_stations, hop_distances
WITH stops AS (
    SELECT 'connection' AS table_name, departurestop AS stop FROM rail_connections
    UNION ALL SELECT 'station', id FROM load_stations
    UNION ALL SELECT 'occupancy', stationfrom FROM crowding_reports
    UNION ALL SELECT 'distance', stationfrom FROM hop_distances
), rejects AS (
    SELECT DISTINCT table_name, origin, position FROM landed_fields WHERE rule IS NOT NULL
    UNION ALL
    SELECT table_name, origin, position FROM landed_entries WHERE position IS NULL AND table_name = 'occupancy'
)
SELECT table_name, count(stop) AS n_rows, count(DISTINCT stop) AS n_stops,
    (SELECT count(*) FROM rejects WHERE rejects.table_name = names.table_name) AS n_rejected
FROM unnest(['connection', 'station', 'occupancy', 'distance']) AS names (table_name)
LEFT JOIN stops USING (table_name)
GROUP BY names.table_name
