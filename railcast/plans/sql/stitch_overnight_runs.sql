WITH pauses AS (
    SELECT *, departuretime > lag(departuretime) OVER along_route + INTERVAL 180 MINUTE AS follows_pause
    FROM rail_connections WINDOW along_route AS (PARTITION BY route ORDER BY departuretime, id)
), journeys AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY route ORDER BY departuretime, id) AS journey
    FROM pauses
)
SELECT route, min(departuretime) AS first_departure, first(departurestop ORDER BY departuretime, id) AS origin,
    last(arrivaltime ORDER BY departuretime, id) AS last_arrival,
    last(arrivalstop ORDER BY departuretime, id) AS destination,
    count(*) AS n_connections, count(DISTINCT departuredate) AS n_dates
FROM journeys
GROUP BY route, journey
