-- Days since the same person's previous discharge, for each flagged stay.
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
  FROM flagged WHERE susspellid IS NOT NULL AND susspellid <> '-1' GROUP BY susspellid),
stays AS (SELECT susspellid, person_id_deid, admidate, disdate FROM summary WHERE last_procode3 IS NOT NULL),
cand AS (
  SELECT x.susspellid AS s, y.susspellid AS prev, y.disdate AS pd
  FROM stays x JOIN stays y
    ON y.person_id_deid = x.person_id_deid AND y.susspellid <> x.susspellid AND y.disdate <= x.admidate),
best AS (SELECT s, prev, pd FROM cand QUALIFY row_number() OVER (PARTITION BY s ORDER BY pd DESC, prev DESC) = 1)
SELECT x.susspellid, x.person_id_deid, x.admidate, b.prev AS previous_susspellid,
       CAST(x.admidate - b.pd AS INTEGER) AS gap_days
FROM stays x LEFT JOIN best b ON b.s = x.susspellid
