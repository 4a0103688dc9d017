-- Comorbidity score per episode, index and weighting: sum over groups of the highest weight.
WITH rules AS (SELECT rule_index AS type, coalesce(trumps, condition) AS "group", code, w.weighting AS score_type, CAST(w.weight AS BIGINT) AS score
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
FROM group_scores GROUP BY ALL
