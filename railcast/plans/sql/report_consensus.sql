SELECT stationfrom, vehicle, traveldate, sum(n)::BIGINT AS n_reports, count(*) AS n_labels,
    first(occupancy ORDER BY n DESC, latest DESC, occupancy) AS consensus, max(n) / sum(n) AS agreement
FROM (
    SELECT stationfrom, vehicle, traveldate, occupancy, count(*) AS n, max(querytime) AS latest
    FROM (SELECT DISTINCT * FROM crowding_reports) GROUP BY ALL
)
GROUP BY ALL
