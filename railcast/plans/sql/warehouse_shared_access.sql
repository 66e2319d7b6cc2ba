-- uses: hop_distances, warehouse_incremental_load
WITH stages AS (
    SELECT unnest(['before', 'after']) AS stage
), legs AS (
    SELECT * FROM stages JOIN warehouse_incremental_load ON stage = 'after' OR NOT is_new
), listed AS (
    SELECT * FROM legs WHERE departurestop IN (SELECT id FROM rail_stations)
), profiles AS (
    SELECT stage, stationfrom, vehicle, traveldate, sum(if(distance > 0, freq, 0))::DOUBLE AS ahead
    FROM hop_distances
    JOIN (SELECT stage, departurestop AS stationto, count(*) AS freq FROM listed GROUP BY ALL) USING (stationto)
    GROUP BY ALL
), seen (stage, table_name, stop, departuretime, ahead) AS (
    SELECT stage, 'delay_features', departurestop, departuretime, ahead
    FROM crowding_reports JOIN profiles USING (stationfrom, vehicle, traveldate) JOIN listed USING (stage)
    WHERE stationfrom = departurestop AND vehicle = route AND traveldate = departuredate
    UNION ALL SELECT stage, 'connection', departurestop, departuretime, NULL FROM legs
    UNION ALL SELECT stage, 'connection_events', departurestop, departuretime, NULL FROM listed
        WHERE arrivalstop IN (SELECT id FROM rail_stations)
    UNION ALL SELECT stage, 'station', id, NULL, NULL FROM stages, rail_stations
    UNION ALL SELECT stage, 'occupancy', stationfrom, NULL, NULL FROM stages, crowding_reports
    UNION ALL SELECT stage, 'distance', stationfrom, NULL, NULL FROM stages, hop_distances
)
SELECT stage, table_name, count(stop) AS n_rows, count(DISTINCT stop) AS n_stops,
    max(departuretime) AS last_departure, sum(ahead) AS traffic_ahead
FROM (
    SELECT stage,
        unnest(['connection', 'station', 'occupancy', 'distance', 'connection_events', 'delay_features']) AS table_name
    FROM stages
)
LEFT JOIN seen USING (stage, table_name)
GROUP BY ALL
