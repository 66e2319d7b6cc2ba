-- uses: report_matches
SELECT stationfrom, vehicle, traveldate, count(*) AS freq, rank() OVER (ORDER BY count(*)) AS freq_rank
FROM report_matches
WHERE length(trip) > 0
GROUP BY stationfrom, vehicle, traveldate
