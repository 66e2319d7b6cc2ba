SELECT scope, area, count(*) AS n_departures, count(*) FILTER (delay = 0) AS n_no_delay,
    count(*) FILTER (delay <> 0 AND delay <= 300) AS n_max_5min, count(*) FILTER (delay > 300) AS n_over_5min,
    avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (
    SELECT unnest(['station', 'country', 'network']) AS scope, unnest([departurestop, country, '']) AS area,
        departuredelay AS delay
    FROM rail_connections JOIN rail_stations ON rail_stations.id = departurestop
)
GROUP BY ALL
