SELECT * FROM (
    SELECT *, CASE
        WHEN vehicle NOT IN (SELECT route FROM rail_connections) THEN 'unknown_vehicle'
        WHEN [vehicle, traveldate] NOT IN (SELECT [route, departuredate] FROM rail_connections) THEN 'no_run'
        WHEN [vehicle, traveldate, stationfrom] NOT IN (
            SELECT [route, departuredate, departurestop] FROM rail_connections) THEN 'stop_not_on_run'
        WHEN [vehicle, traveldate, stationfrom] NOT IN (
            SELECT [route, departuredate, departurestop] FROM rail_connections WHERE length(trip) > 0) THEN 'no_trip'
        WHEN stationfrom NOT IN (SELECT id FROM rail_stations) THEN 'unlisted_station'
        END AS reason
    FROM crowding_reports
)
WHERE reason IS NOT NULL
