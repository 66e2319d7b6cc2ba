-- nests: warehouse_full_load
-- uses: dedup_last_physical as rail_connections, hop_distances, upsert_connections
WITH unchanged AS (
    SELECT 'station', count(*) FROM rail_stations
    UNION ALL SELECT 'occupancy', count(*) FROM crowding_reports
    UNION ALL SELECT 'distance', count(*) FROM hop_distances
)
SELECT 'wipe' AS stage, table_name, n_rows FROM warehouse_full_load
UNION ALL SELECT 'dedup', 'connection', count(*) FROM rail_connections
UNION ALL SELECT 'merge', 'connection', count(*) FROM upsert_connections
UNION ALL SELECT unnest(['dedup', 'merge']), * FROM unchanged
