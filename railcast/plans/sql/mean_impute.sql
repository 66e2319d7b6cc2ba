-- uses: dated_features, distance_matrix
WITH dense AS (
    SELECT names.stationname, is_train, mean_distance,
        avg(mean_distance) FILTER (is_train) OVER (PARTITION BY names.stationname) AS fill_value
    FROM dated_features
    CROSS JOIN (SELECT DISTINCT stationname FROM distance_matrix) AS names
    LEFT JOIN distance_matrix AS cell ON cell.stationname = names.stationname
        AND stationfrom = departurestop AND vehicle = route AND traveldate = departuredate
)
SELECT stationname, fill_value, count(mean_distance) FILTER (is_train) AS n_learned,
    count(*) - count(mean_distance) AS n_filled, stddev_pop(coalesce(mean_distance, fill_value)) AS stddev_after
FROM dense
WHERE fill_value IS NOT NULL
GROUP BY ALL
