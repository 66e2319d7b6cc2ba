SELECT departurestop, stationname, freq
FROM (SELECT departurestop, count(*) AS freq FROM rail_connections GROUP BY ALL)
JOIN rail_stations ON id = departurestop
