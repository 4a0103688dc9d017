-- Deaths by year and provider, and those expected from the share of deaths in each stratum.
WITH flag_input AS (SELECT *, coalesce(epistat = 3 AND admidate IS NOT NULL AND disdate IS NOT NULL AND dismeth IS NOT NULL AND dismeth <> '8' AND susspellid IS NOT NULL AND susspellid <> '-1', false) AS eligible FROM inpatient_episodes),
flag_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN eligible THEN susspellid END
    ORDER BY epistart DESC NULLS LAST, epiorder DESC NULLS LAST, epiend DESC NULLS LAST,
             epikey DESC, fyear DESC, procode3 DESC) AS rn
  FROM flag_input),
flagged AS (SELECT *, eligible AND rn = 1 AS last_episode_in_spell FROM flag_ranked),
scores AS (WITH rules AS (SELECT rule_index AS type, coalesce(trumps, condition) AS "group", code, w.weighting AS score_type, CAST(w.weight AS BIGINT) AS score
  FROM (SELECT rule_index, condition, trumps, UNNEST(codes) AS code, weights FROM comorbidity_rules) c,
       (SELECT UNNEST(c.weights) AS w)),
diagnoses AS (SELECT epikey, fyear, procode3, CASE WHEN regexp_matches(diagnosis, '^[A-Z][0-9]{4}') THEN substr(diagnosis, 1, 5) ELSE substr(diagnosis, 1, 4) END AS diagnosis
  FROM (UNPIVOT (SELECT epikey, fyear, procode3, diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20 FROM inpatient_episodes)
        ON diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20 INTO NAME slot VALUE diagnosis)),
group_scores AS (
  SELECT d.procode3, d.fyear, d.epikey, r.type, r."group", r.score_type, max(r.score) AS score
  FROM diagnoses d JOIN rules r ON starts_with(d.diagnosis, r.code)
  GROUP BY ALL)
SELECT procode3, fyear, epikey, type, score_type, CAST(sum(score) AS BIGINT) AS score
FROM group_scores GROUP BY ALL),
stays AS (
  SELECT f.fyear, f.procode3, coalesce(f.dismeth = '4', false) AS died, f.sex,
         CASE WHEN starts_with(f.admimeth, '2') THEN 'emergency' WHEN starts_with(f.admimeth, '1') THEN 'elective' ELSE 'other' END AS admission,
         CASE WHEN f.admiage >= 90 THEN 90 WHEN f.admiage >= 0 THEN 5 * (f.admiage // 5) END AS age_band,
         CASE WHEN s.score > 5 THEN 'high' WHEN s.score > 0 THEN 'low' ELSE 'none' END AS level
  FROM flagged f LEFT JOIN scores s ON s.epikey = f.epikey AND s.fyear = f.fyear AND s.procode3 = f.procode3
   AND s.type = 'charlson' AND s.score_type = 'charlson'
  WHERE f.last_episode_in_spell),
rated AS (SELECT *, avg(CAST(died AS INTEGER)) OVER (PARTITION BY fyear, admission, sex, age_band, level) AS chance FROM stays)
SELECT fyear, procode3, count(*) AS stays, count(*) FILTER (died) AS deaths, sum(chance) AS expected,
       CASE WHEN sum(chance) > 0 THEN count(*) FILTER (died) / sum(chance) END AS ratio
FROM rated GROUP BY ALL
