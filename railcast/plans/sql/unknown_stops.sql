SELECT stop, count(*) FILTER (departurestop = stop) AS n_departures, count(*) FILTER (arrivalstop = stop) AS n_arrivals,
    count(DISTINCT route) AS n_routes, min(departuretime) AS first_seen, max(departuretime) AS last_seen,
    (SELECT count(*) FROM crowding_reports WHERE stationfrom = stop) AS n_reports
FROM (SELECT *, unnest(list_distinct([departurestop, arrivalstop])) AS stop FROM rail_connections)
WHERE stop NOT IN (SELECT id FROM rail_stations)
GROUP BY stop
