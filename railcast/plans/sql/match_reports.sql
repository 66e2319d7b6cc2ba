-- uses: report_matches
SELECT querytime, connectionid, stationfrom, stationto, traveldate, vehicle, occupancy, useragent,
    id, departuretime, departuredelay
FROM report_matches
