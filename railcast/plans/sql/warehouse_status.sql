SELECT 'rail_connections' AS table_name, count(*) AS n_rows, max(departuretime) AS high_water_mark
FROM rail_connections
UNION ALL SELECT 'rail_stations', count(*), NULL FROM rail_stations
UNION ALL SELECT 'crowding_reports', count(*), NULL FROM crowding_reports
