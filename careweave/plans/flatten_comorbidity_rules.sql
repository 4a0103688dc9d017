-- Both rule sets flattened to one row per condition group, prefix and weighting.
SELECT rule_index AS type, coalesce(trumps, condition) AS "group", code, w.weighting AS score_type, CAST(w.weight AS BIGINT) AS score
  FROM (SELECT rule_index, condition, trumps, UNNEST(codes) AS code, weights FROM comorbidity_rules) c,
       (SELECT UNNEST(c.weights) AS w)
