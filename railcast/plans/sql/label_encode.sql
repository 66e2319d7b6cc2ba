-- uses: occupancy_features
SELECT id, agent AS useragent,
    (dense_rank() OVER (ORDER BY known.useragent) - 1)::INT AS useragent_code,
    (dense_rank() OVER (ORDER BY route) - 1)::INT AS route_code,
    (dense_rank() OVER (ORDER BY departurename) - 1)::INT AS departurename_code,
    (dense_rank() OVER (ORDER BY arrivalname) - 1)::INT AS arrivalname_code,
    (dense_rank() OVER (ORDER BY traintype) - 1)::INT AS traintype_code
FROM (
    SELECT id, useragent AS agent,
        coalesce(nullif(COLUMNS(['useragent', 'route', 'departurename', 'arrivalname', 'traintype']), 'None'),
            'UNKNOWN')
    FROM occupancy_features
) AS known
