-- Finished episodes by year, sex and five-year age band.
SELECT fyear, sex,
       CAST(CASE WHEN admiage >= 0 AND admiage < 90 THEN 5 * (admiage // 5)
                 WHEN admiage >= 90 THEN 90 END AS INTEGER) AS age_band,
       count(*) AS episodes
FROM inpatient_episodes WHERE fce = 1 AND epistat = 3 AND classpat IN ('1', '2', '5') GROUP BY ALL
