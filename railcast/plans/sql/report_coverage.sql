-- uses: report_matches
SELECT departuredate, array_to_string(regexp_extract_all(route, '[A-Z]'), '') AS traintype, count(*) AS n_connections,
    count(*) FILTER (reported) AS n_reported, avg(reported::INT) AS coverage,
    count(DISTINCT route) AS n_runs, count(DISTINCT route) FILTER (reported) AS n_reported_runs
FROM (SELECT *, id IN (SELECT id FROM report_matches) AS reported FROM rail_connections)
GROUP BY ALL
