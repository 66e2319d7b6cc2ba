-- uses: all_hops, report_seeds
SELECT * FROM all_hops SEMI JOIN report_seeds USING (stationfrom, vehicle, traveldate)
