-- uses: occupancy_features
-- The crowding features, marked for training if they depart before the timetable's last seven days.
SELECT *, departuretime::DATE <= (SELECT max(departuretime)::DATE - 7 FROM rail_connections) AS is_train
FROM occupancy_features
