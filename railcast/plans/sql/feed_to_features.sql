-- uses: load_connections as rail_connections, load_stations as rail_stations, load_reports as crowding_reports
-- uses: occupancy_features
SELECT * FROM occupancy_features
