SELECT week_start, traintype,
    row_number() OVER (PARTITION BY week_start, traintype ORDER BY n_late DESC, n_departures, route)::INT AS place,
    route, n_departures, n_late
FROM (
    SELECT date_trunc('week', departuretime)::DATE AS week_start,
        array_to_string(regexp_extract_all(route, '[A-Z]'), '') AS traintype,
        route, count(*) AS n_departures, count(*) FILTER (departuredelay > 300) AS n_late
    FROM rail_connections GROUP BY ALL
)
WHERE n_late > 0
QUALIFY place <= 10
