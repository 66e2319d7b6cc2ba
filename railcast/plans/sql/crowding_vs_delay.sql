-- uses: report_matches, delay_classes
WITH pairs AS (
    SELECT occupancy, delay_category FROM report_matches JOIN delay_classes USING (departuredelay)
), grid AS (
    SELECT occupancy, delay_category, label_total * class_total / (SELECT count(*) FROM pairs) AS expected
    FROM (SELECT occupancy, count(*) AS label_total FROM pairs GROUP BY ALL),
        (SELECT delay_category, count(*) AS class_total FROM pairs GROUP BY ALL)
)
SELECT occupancy, delay_category, count(pairs.occupancy) AS n, expected, n / expected AS lift
FROM grid LEFT JOIN pairs USING (occupancy, delay_category)
GROUP BY grid.occupancy, grid.delay_category, expected
