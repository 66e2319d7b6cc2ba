-- uses: valid_entries
SELECT field['id'] AS id, field['stationname'] AS stationname, field['country'] AS country,
    field['longitude']::DOUBLE AS longitude, field['latitude']::DOUBLE AS latitude
FROM valid_entries
WHERE table_name = 'station'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY origin, position) = 1
