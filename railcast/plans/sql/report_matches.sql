SELECT * FROM crowding_reports JOIN rail_connections
    ON (stationfrom, vehicle, traveldate) = (departurestop, route, departuredate)
