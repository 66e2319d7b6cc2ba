SELECT departurestop, date_trunc('hour', departuretime) AS hour_start, count(*) AS n_departures,
    count(*) FILTER (departuredelay > 300) AS n_late,
    avg(departuredelay) AS mean_delay, max(departuredelay) AS max_delay
FROM rail_connections
GROUP BY ALL
