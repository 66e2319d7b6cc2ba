-- uses: occupancy_features
WITH categories AS (
    SELECT example, id, useragent, unnest(range(5)) AS input,
        unnest([useragent, route, departurename, arrivalname, traintype]) AS value
    FROM (SELECT *, row_number() OVER () AS example FROM occupancy_features)
), numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY input, value) - 1)::INT AS indicator FROM categories WHERE value IS NOT NULL
)
SELECT id, useragent, list(indicator ORDER BY indicator) AS hot, (SELECT max(indicator) + 1 FROM numbered) AS width
FROM numbered
GROUP BY example, id, useragent
