-- uses: hop_distances
WITH daily AS (
    SELECT departurestop, departuredate, count(*) AS n FROM rail_connections GROUP BY ALL
), known AS (
    SELECT stationfrom, vehicle, traveldate, distance AS ahead,
        (SELECT coalesce(sum(n), 0) FROM daily WHERE departurestop = stationto AND departuredate < traveldate) AS freq
    FROM hop_distances
    WHERE stationfrom IN (SELECT id FROM rail_stations) AND stationto IN (SELECT id FROM rail_stations)
)
SELECT stationfrom, vehicle, traveldate,
    coalesce(sum(freq) FILTER (ahead > 0), 0)::DOUBLE AS absolute_freqs,
    coalesce(sum(freq / ahead) FILTER (ahead <> 0), 0) AS weighted_freqs,
    coalesce(sum(freq / ahead) FILTER (ahead > 0), 0) AS weighted_positive_freqs,
    avg(ahead) AS distance
FROM known
GROUP BY ALL
