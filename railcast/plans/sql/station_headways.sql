SELECT departurestop, departuredate, count(*) AS n_departures, avg(gap) AS mean_gap, max(gap) AS max_gap,
    sum(gap * gap) / nullif(2 * sum(gap), 0) AS mean_wait
FROM (
    SELECT *, epoch(departuretime - lag(departuretime) OVER through_day) AS gap
    FROM rail_connections WINDOW through_day AS (PARTITION BY departurestop, departuredate ORDER BY departuretime)
)
GROUP BY ALL
