WITH days AS (
    SELECT route, departuretime::DATE AS travel_day, count(*) AS n_departures, avg(departuredelay) AS mean_delay
    FROM rail_connections GROUP BY ALL
)
SELECT days.*, count(id) AS prior_departures, avg(departuredelay) AS prior_mean_delay,
    avg((departuredelay > 300)::INT) AS prior_late_share
FROM days LEFT JOIN rail_connections AS earlier
    ON earlier.route = days.route AND departuretime::DATE BETWEEN travel_day - 7 AND travel_day - 1
GROUP BY ALL
