-- uses: reported_features
SELECT * EXCLUDE (delay_category) FROM reported_features
