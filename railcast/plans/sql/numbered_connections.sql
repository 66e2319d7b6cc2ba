-- Each connection with its number in its run, and the number of the first departure from its stop.
SELECT *, min(number) OVER (PARTITION BY route, departuredate, departurestop) AS position
FROM (
    SELECT *, row_number() OVER (PARTITION BY route, departuredate ORDER BY departuretime, id) - 1 AS number
    FROM rail_connections
)
