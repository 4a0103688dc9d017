-- Discharges followed by another emergency stay of the same person within 30 days.
WITH flag_input AS (SELECT *, coalesce(epistat = 3 AND admidate IS NOT NULL AND disdate IS NOT NULL AND dismeth IS NOT NULL AND dismeth <> '8' AND susspellid IS NOT NULL AND susspellid <> '-1', false) AS eligible FROM inpatient_episodes),
flag_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN eligible THEN susspellid END
    ORDER BY epistart DESC NULLS LAST, epiorder DESC NULLS LAST, epiend DESC NULLS LAST,
             epikey DESC, fyear DESC, procode3 DESC) AS rn
  FROM flag_input),
flagged AS (SELECT *, eligible AND rn = 1 AS last_episode_in_spell FROM flag_ranked),
stays AS (SELECT susspellid, fyear, procode3, person_id_deid, admidate, disdate, admimeth
          FROM flagged WHERE last_episode_in_spell),
idx AS (SELECT * FROM stays WHERE person_id_deid IS NOT NULL AND disdate IS NOT NULL),
hits AS (
  SELECT DISTINCT r.susspellid FROM idx r JOIN stays s
    ON s.person_id_deid = r.person_id_deid AND s.susspellid <> r.susspellid
   AND starts_with(s.admimeth, '2') AND s.admidate IS NOT NULL
   AND s.admidate BETWEEN r.disdate AND r.disdate + 30)
SELECT r.fyear, r.procode3, count(*) AS discharges, count(h.susspellid) AS readmitted
FROM idx r LEFT JOIN hits h ON h.susspellid = r.susspellid GROUP BY ALL
