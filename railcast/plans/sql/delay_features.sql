-- uses: reported_features
SELECT * EXCLUDE (occupancy, useragent) FROM reported_features
