-- The last eligible episode of every spell, by a ranking window over the spell.
WITH flag_input AS (SELECT *, coalesce(epistat = 3 AND admidate IS NOT NULL AND disdate IS NOT NULL AND dismeth IS NOT NULL AND dismeth <> '8' AND susspellid IS NOT NULL AND susspellid <> '-1', false) AS eligible FROM inpatient_episodes),
flag_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN eligible THEN susspellid END
    ORDER BY epistart DESC NULLS LAST, epiorder DESC NULLS LAST, epiend DESC NULLS LAST,
             epikey DESC, fyear DESC, procode3 DESC) AS rn
  FROM flag_input),
flagged AS (SELECT *, eligible AND rn = 1 AS last_episode_in_spell FROM flag_ranked)
SELECT epikey, fyear, procode3, susspellid, last_episode_in_spell FROM flagged
