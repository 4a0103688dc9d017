-- One row per spell across its episodes, years and providers.
WITH flag_input AS (SELECT *, coalesce(epistat = 3 AND admidate IS NOT NULL AND disdate IS NOT NULL AND dismeth IS NOT NULL AND dismeth <> '8' AND susspellid IS NOT NULL AND susspellid <> '-1', false) AS eligible FROM inpatient_episodes),
flag_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN eligible THEN susspellid END
    ORDER BY epistart DESC NULLS LAST, epiorder DESC NULLS LAST, epiend DESC NULLS LAST,
             epikey DESC, fyear DESC, procode3 DESC) AS rn
  FROM flag_input),
flagged AS (SELECT *, eligible AND rn = 1 AS last_episode_in_spell FROM flag_ranked),
summary AS (
  SELECT susspellid, count(*) AS episodes, count(DISTINCT fyear) AS fyears, count(DISTINCT procode3) AS providers,
         min(admidate) AS admidate, max(disdate) AS disdate, min(person_id_deid) AS person_id_deid,
         max(CASE WHEN last_episode_in_spell THEN procode3 END) AS last_procode3
  FROM flagged WHERE susspellid IS NOT NULL AND susspellid <> '-1' GROUP BY susspellid)
SELECT susspellid, episodes, fyears, providers, admidate, disdate,
       CAST(disdate - admidate AS INTEGER) AS los_days, person_id_deid, last_procode3
FROM summary
