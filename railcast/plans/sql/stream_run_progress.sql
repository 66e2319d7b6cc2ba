-- uses: numbered_connections
SELECT route, departuredate, departurestop AS last_stop, arrivalstop AS next_stop, departuretime AS last_departure,
    departuredelay AS current_delay,
    departuredelay - lag(departuredelay) OVER (PARTITION BY route, departuredate ORDER BY number) AS delay_change,
    count(*) OVER (PARTITION BY route, departuredate) AS n_connections
FROM numbered_connections
QUALIFY number = n_connections - 1
