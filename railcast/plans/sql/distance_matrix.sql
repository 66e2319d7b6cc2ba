-- uses: hop_distances
SELECT stationfrom, vehicle, traveldate, stationname,
    (dense_rank() OVER (ORDER BY stationname) - 1)::INT AS column_index, avg(distance) AS mean_distance
FROM hop_distances JOIN rail_stations ON id = stationto
GROUP BY stationfrom, vehicle, traveldate, stationname
