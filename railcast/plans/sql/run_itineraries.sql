-- uses: numbered_connections
SELECT route, departuredate, list(departurestop ORDER BY number) AS stops,
    list(position::INT ORDER BY number) AS positions, min(departuretime) AS first_departure
FROM numbered_connections
GROUP BY ALL
