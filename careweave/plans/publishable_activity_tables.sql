-- Finished episodes and people by every subset of five breakdowns, small numbers protected.
WITH bands AS (
  SELECT fyear, imd04rk, CAST(ntile(5) OVER (PARTITION BY fyear ORDER BY imd04rk) AS INTEGER) AS imd_quintile
  FROM (SELECT DISTINCT fyear, imd04rk FROM inpatient_episodes WHERE imd04rk IS NOT NULL)),
finished AS (
  SELECT e.fyear, procode3, resgor, sex, imd_quintile, epikey, person_id_deid,
         CAST(CASE WHEN admiage >= 0 AND admiage < 90 THEN 5 * (admiage // 5) WHEN admiage >= 90 THEN 90 END AS INTEGER) AS age_band
  FROM inpatient_episodes e LEFT JOIN bands b ON b.fyear = e.fyear AND b.imd04rk = e.imd04rk
  WHERE fce = 1 AND epistat = 3 AND classpat IN ('1', '2', '5')),
counted AS (
  SELECT fyear,
         concat_ws(',', CASE WHEN grouping(procode3) = 0 THEN 'procode3' END, CASE WHEN grouping(resgor) = 0 THEN 'resgor' END,
                   CASE WHEN grouping(sex) = 0 THEN 'sex' END, CASE WHEN grouping(age_band) = 0 THEN 'age_band' END,
                   CASE WHEN grouping(imd_quintile) = 0 THEN 'imd_quintile' END) AS split_by,
         procode3, resgor, sex, age_band, imd_quintile,
         count(DISTINCT coalesce(epikey, '')) AS episodes, count(DISTINCT person_id_deid) AS people
  FROM finished GROUP BY fyear, CUBE (procode3, resgor, sex, age_band, imd_quintile))
SELECT * REPLACE (
  CASE WHEN episodes NOT BETWEEN 1 AND 7 THEN 5 * ((episodes + 2) // 5) END AS episodes,
  CASE WHEN people NOT BETWEEN 1 AND 7 THEN 5 * ((people + 2) // 5) END AS people)
FROM counted
