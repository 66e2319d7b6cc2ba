-- uses: connection_events
SELECT traintype, departure_dow, departure_hour, count(*) AS n_departures, avg(departuredelay) AS mean_delay,
    median(departuredelay) AS median_delay, avg((departuredelay > 300)::INT) AS late_share
FROM connection_events
GROUP BY ALL
