-- uses: distance_matrix, occupancy_features
SELECT id, useragent, occupancy, cell_columns, cell_values,
    (SELECT count(DISTINCT stationname)::INT FROM distance_matrix) AS width
FROM occupancy_features LEFT JOIN (
    SELECT stationfrom AS departurestop, vehicle AS route, traveldate AS departuredate,
        list(column_index ORDER BY column_index) AS cell_columns,
        list(mean_distance ORDER BY column_index) AS cell_values
    FROM distance_matrix GROUP BY ALL
) USING (departurestop, route, departuredate)
