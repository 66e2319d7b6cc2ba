-- uses: stop_position
WITH rides AS (
    SELECT route, departuredate, occupancy, position AS first_leg, coalesce((
        SELECT min(number) FROM numbered_connections AS leg
        WHERE leg.route = vehicle AND leg.departuredate = traveldate AND leg.arrivalstop = nullif(stationto, '')
            AND leg.number >= boarding.position
    ), position) AS last_leg
    FROM crowding_reports JOIN stop_position AS boarding
        ON (stationfrom, vehicle, traveldate) = (departurestop, route, departuredate)
)
SELECT id, occupancy, departurestop, arrivalstop, count(*) AS n_reports,
    count(*) FILTER (number = first_leg) AS n_boarding
FROM (SELECT *, unnest(generate_series(first_leg, last_leg)) AS number FROM rides)
JOIN numbered_connections USING (route, departuredate, number)
GROUP BY ALL
