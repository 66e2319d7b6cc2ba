-- uses: numbered_connections, delay_classes
WITH classed AS (
    SELECT route, departuredate, number, delay_category
    FROM numbered_connections JOIN delay_classes USING (departuredelay)
)
SELECT *, n / sum(n) OVER (PARTITION BY stops_ahead, from_class) AS share
FROM (
    SELECT (later.number - earlier.number)::INT AS stops_ahead, earlier.delay_category AS from_class,
        later.delay_category AS to_class, count(*) AS n
    FROM classed AS earlier JOIN classed AS later USING (route, departuredate)
    WHERE later.number > earlier.number
    GROUP BY ALL
)
