-- uses: numbered_connections
WITH sized AS (
    SELECT *, max(number) OVER (PARTITION BY route, departuredate) AS last_number FROM numbered_connections
), late AS (
    SELECT *, number - row_number() OVER (PARTITION BY route, departuredate ORDER BY number) AS episode
    FROM sized WHERE departuredelay > 300
)
SELECT arg_min(id, number) AS first_id, route, departuredate, arg_min(departurestop, number) AS first_stop,
    min(departuretime) AS started_at, count(*) AS n_stops, max(departuredelay) AS peak_delay,
    max(number) < max(last_number) AS recovered
FROM late
GROUP BY route, departuredate, episode
