-- uses: numbered_connections
SELECT departurestop, route, departuredate, position, count(*) AS calls, bool_or(length(trip) > 0) AS has_trip
FROM numbered_connections
GROUP BY ALL
