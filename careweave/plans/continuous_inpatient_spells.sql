-- Chains of a person's stays linked by overlapping or adjoining dates (connected components).
WITH RECURSIVE flag_input AS (SELECT *, coalesce(epistat = 3 AND admidate IS NOT NULL AND disdate IS NOT NULL AND dismeth IS NOT NULL AND dismeth <> '8' AND susspellid IS NOT NULL AND susspellid <> '-1', false) AS eligible FROM inpatient_episodes),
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
links AS (
  SELECT a.susspellid AS x, b.susspellid AS y FROM stays a JOIN stays b
    ON a.person_id_deid = b.person_id_deid AND a.susspellid <> b.susspellid
   AND a.admidate IS NOT NULL AND a.disdate IS NOT NULL AND b.admidate IS NOT NULL AND b.disdate IS NOT NULL
   AND b.admidate BETWEEN a.admidate AND a.disdate + 1),
edges AS (SELECT x, y FROM links UNION SELECT y, x FROM links),
reach(x, y) AS (SELECT susspellid, susspellid FROM stays UNION SELECT r.x, e.y FROM reach r JOIN edges e ON e.x = r.y),
chain AS (SELECT x, min(y) AS chain_id FROM reach GROUP BY x),
sized AS (
  SELECT c.x, c.chain_id, count(*) OVER (PARTITION BY c.chain_id) AS chain_size,
         min(s.admidate) OVER (PARTITION BY c.chain_id) AS chain_admidate,
         max(s.disdate) OVER (PARTITION BY c.chain_id) AS chain_disdate
  FROM chain c JOIN stays s ON s.susspellid = c.x)
SELECT s.susspellid, s.person_id_deid, z.chain_id, z.chain_size, z.chain_admidate, z.chain_disdate
FROM stays s JOIN sized z ON z.x = s.susspellid
