-- uses: all_profiles, report_seeds
SELECT * FROM all_profiles SEMI JOIN report_seeds USING (stationfrom, vehicle, traveldate)
