-- Which diagnosis categories follow which over people's lives.
WITH d AS (
  SELECT person_id_deid AS p, epistart, CASE WHEN regexp_matches(diagnosis, '^[A-Z][0-9]{4}') THEN substr(diagnosis, 1, 5) ELSE substr(diagnosis, 1, 4) END AS diagnosis
  FROM (UNPIVOT (SELECT person_id_deid, epistart, COLUMNS('^diag_[0-9]{2}$') FROM inpatient_episodes
                 WHERE person_id_deid IS NOT NULL AND epistart IS NOT NULL)
        ON COLUMNS('^diag_[0-9]{2}$') INTO NAME slot VALUE diagnosis)),
firsts AS (SELECT p, substr(diagnosis, 1, 3) AS c, min(epistart) AS day FROM d WHERE length(diagnosis) >= 3 GROUP BY ALL),
holders AS (SELECT c, count(*) AS n FROM firsts GROUP BY c),
pairs AS (
  SELECT a.c AS first_code, b.c AS later_code, count(*) FILTER (a.day < b.day) AS people,
         avg(date_diff('day', a.day, b.day)) FILTER (a.day < b.day) AS mean_days, count(*) AS people_with_both
  FROM firsts a JOIN firsts b ON a.p = b.p AND a.c <> b.c GROUP BY ALL)
SELECT first_code, later_code, people, mean_days, people_with_both,
       people_with_both * (SELECT count(DISTINCT p) FROM firsts) / (f.n * l.n) AS lift
FROM pairs JOIN holders f ON f.c = first_code JOIN holders l ON l.c = later_code WHERE people > 0
