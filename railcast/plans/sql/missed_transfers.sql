SELECT stop, count(*) AS n_transfers, count(*) FILTER (slack < 180) AS n_missed, n_missed / n_transfers AS missed_share
FROM (
    SELECT onward.departurestop AS stop,
        epoch(onward.departuretime - feeder.arrivaltime) + onward.departuredelay - feeder.arrivaldelay AS slack
    FROM (SELECT *, unnest([arrivaltime::DATE, arrivaltime::DATE + 1]) AS change_day FROM rail_connections) AS feeder
    JOIN rail_connections AS onward
        ON onward.departurestop = feeder.arrivalstop AND onward.departuretime::DATE = change_day
        AND onward.route <> feeder.route
        AND onward.departuretime
            BETWEEN feeder.arrivaltime + INTERVAL 3 MINUTE AND feeder.arrivaltime + INTERVAL 15 MINUTE
)
GROUP BY stop
