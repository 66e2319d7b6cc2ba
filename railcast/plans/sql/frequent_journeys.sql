SELECT stationfrom, stationto, count(*) AS approx_reports, sum(count(*)) OVER ()::BIGINT AS n_total
FROM crowding_reports
WHERE stationto <> ''
GROUP BY stationfrom, stationto
QUALIFY approx_reports >= 0.001 * n_total
