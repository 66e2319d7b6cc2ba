WITH places AS (
    SELECT *, regexp_replace(longitude::VARCHAR, '\.0$', '') AS x, regexp_replace(latitude::VARCHAR, '\.0$', '') AS y
    FROM rail_stations
)
SELECT leg.* EXCLUDE (load_seq),
    departuretime - INTERVAL 1 HOUR AS departuretime_local, arrivaltime - INTERVAL 1 HOUR AS arrivaltime_local,
    target.* EXCLUDE (arrivalstop),
    month(departuretime)::INT AS departure_month, day(departuretime)::INT AS departure_day,
    dayofweek(departuretime)::INT AS departure_dow, hour(departuretime_local)::INT AS departure_hour,
    origin.* EXCLUDE (departurestop),
    array_to_string(regexp_extract_all(route, '[A-Z]'), '') AS traintype
FROM rail_connections AS leg
JOIN (SELECT id, stationname, longitude, latitude, country, x, y FROM places) AS target (
    arrivalstop, arrival, arrival_longitude, arrival_latitude, arrival_country,
    arrival_longitude_str, arrival_latitude_str
) USING (arrivalstop)
JOIN (SELECT id, stationname, longitude, latitude, country, x, y FROM places) AS origin (
    departurestop, departure, departure_longitude, departure_latitude, departure_country,
    departure_longitude_str, departure_latitude_str
) USING (departurestop)
