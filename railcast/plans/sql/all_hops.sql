-- uses: stop_position
-- The hops of every call, reported or not.
SELECT origin.departurestop AS stationfrom, target.departurestop AS stationto, route AS vehicle,
    departuredate AS traveldate, (target.position - origin.position)::INT AS distance
FROM stop_position AS origin JOIN numbered_connections AS target USING (route, departuredate)
