-- uses: hop_distances, station_frequency
SELECT hop.*, freq, freq * (distance > 0)::DOUBLE AS absolute_freq,
    coalesce(freq / nullif(distance, 0), 0) AS weighted_freq, greatest(weighted_freq, 0) AS weighted_positive_freq
FROM hop_distances AS hop JOIN station_frequency ON stationto = departurestop
WHERE stationfrom IN (SELECT id FROM rail_stations)
