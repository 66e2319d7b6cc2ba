-- uses: all_hops, station_frequency
SELECT stationfrom, vehicle, traveldate,
    coalesce(sum(freq) FILTER (hop.distance > 0), 0)::DOUBLE AS absolute_freqs,
    coalesce(sum(freq / hop.distance) FILTER (hop.distance <> 0), 0) AS weighted_freqs,
    coalesce(sum(freq / hop.distance) FILTER (hop.distance > 0), 0) AS weighted_positive_freqs,
    avg(hop.distance) AS distance
FROM all_hops AS hop JOIN station_frequency ON stationto = departurestop
WHERE stationfrom IN (SELECT id FROM rail_stations)
GROUP BY ALL
