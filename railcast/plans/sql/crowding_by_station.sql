-- uses: report_matches
SELECT *, n / sum(n) OVER (PARTITION BY stationfrom, daypart) AS share
FROM (
    SELECT stationfrom, CASE
        WHEN isodow(departuretime) > 5 THEN 'other'
        WHEN hour(departuretime) IN (7, 8, 9, 10) THEN 'morning_commute'
        WHEN hour(departuretime) IN (16, 17, 18, 19) THEN 'evening_commute'
        ELSE 'other' END AS daypart, occupancy, stationname, count(*) AS n
    FROM report_matches JOIN rail_stations ON rail_stations.id = stationfrom
    GROUP BY ALL
)
