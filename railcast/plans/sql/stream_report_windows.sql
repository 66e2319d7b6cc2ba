-- uses: load_reports
SELECT time_bucket(INTERVAL 10 MINUTE, querytime) - to_minutes(lead_time) AS period_start, stationfrom, occupancy,
    count(*) AS n_reports, max(querytime) AS last_report
FROM (SELECT *, unnest([0, 10, 20]) AS lead_time FROM load_reports)
GROUP BY ALL
