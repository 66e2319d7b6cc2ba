-- uses: all_departure_features, report_seeds
SELECT occupancy, useragent, departure.*
FROM crowding_reports
SEMI JOIN report_seeds USING (stationfrom, vehicle, traveldate)
JOIN all_departure_features AS departure ON (stationfrom, vehicle, traveldate) = (departurestop, route, departuredate)
