-- uses: warehouse_incremental_load as rail_connections, stored_and_landed_reports as crowding_reports
-- uses: hop_distances
SELECT * FROM hop_distances
