WITH served AS (
    SELECT route, departuretime::DATE AS travel_day, count(*) AS n FROM rail_connections GROUP BY ALL
), spans AS (
    SELECT route, unnest(generate_series(min(travel_day), max(travel_day), INTERVAL 1 DAY))::DATE AS travel_day
    FROM served GROUP BY route
)
SELECT route, travel_day, count(*) OVER weekday AS n_days, count(n) OVER weekday AS n_served,
    avg(n) OVER weekday AS usual_connections
FROM spans LEFT JOIN served USING (route, travel_day)
WINDOW weekday AS (PARTITION BY route, dayofweek(travel_day))
QUALIFY n IS NULL AND 2 * n_served > n_days
