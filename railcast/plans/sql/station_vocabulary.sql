-- uses: distance_matrix
SELECT DISTINCT column_index, stationname FROM distance_matrix
