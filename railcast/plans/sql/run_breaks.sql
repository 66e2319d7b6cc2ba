-- uses: numbered_connections
SELECT leg.id, route, departuredate, previous.id AS previous_id,
    if(leg.departurestop <> previous.arrivalstop, 'stop_gap', 'time_overlap') AS kind,
    epoch(leg.departuretime - previous.arrivaltime) AS wait_seconds
FROM numbered_connections AS leg
JOIN (SELECT * REPLACE (number + 1 AS number) FROM numbered_connections) AS previous
    USING (route, departuredate, number)
WHERE leg.departurestop <> previous.arrivalstop OR leg.departuretime < previous.arrivaltime
