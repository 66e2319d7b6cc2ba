-- uses: connection_events
SELECT departurestop, arrivalstop, departure, arrival,
    2 * 6371 * asin(sqrt(
        sin(radians(arrival_latitude - departure_latitude) / 2) ** 2
        + cos(radians(departure_latitude)) * cos(radians(arrival_latitude))
        * sin(radians(arrival_longitude - departure_longitude) / 2) ** 2
    )) AS length_km,
    count(*) AS n_connections, avg(arrivaldelay - departuredelay) AS mean_gain,
    avg((arrivaldelay - departuredelay > 0)::INT) AS gain_share,
    avg(epoch(arrivaltime - departuretime)) FILTER (arrivaltime > departuretime) AS mean_ride_seconds
FROM connection_events
GROUP BY ALL
