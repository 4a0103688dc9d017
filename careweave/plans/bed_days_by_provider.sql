-- Bed days of completed stays per year and provider.
WITH flag_input AS (SELECT *, coalesce(epistat = 3 AND admidate IS NOT NULL AND disdate IS NOT NULL AND dismeth IS NOT NULL AND dismeth <> '8' AND susspellid IS NOT NULL AND susspellid <> '-1', false) AS eligible FROM inpatient_episodes),
flag_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN eligible THEN susspellid END
    ORDER BY epistart DESC NULLS LAST, epiorder DESC NULLS LAST, epiend DESC NULLS LAST,
             epikey DESC, fyear DESC, procode3 DESC) AS rn
  FROM flag_input),
flagged AS (SELECT *, eligible AND rn = 1 AS last_episode_in_spell FROM flag_ranked),
stays AS (SELECT fyear, procode3, CAST(disdate - admidate AS BIGINT) AS los FROM flagged
          WHERE last_episode_in_spell AND disdate IS NOT NULL AND admidate IS NOT NULL)
SELECT fyear, procode3, count(*) AS stays, CAST(sum(los) AS BIGINT) AS bed_days,
       count(*) FILTER (WHERE los = 0) AS same_day, count(*) FILTER (WHERE los < 0) AS negative
FROM stays GROUP BY ALL
