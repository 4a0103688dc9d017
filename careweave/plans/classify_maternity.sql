-- Derived maternity episode type of every inpatient episode.
SELECT epikey, fyear, CASE WHEN NOT coalesce(epistat = 3 AND classpat IN ('1', '2', '5') AND delmeth_1 IS NOT NULL, false) THEN NULL
     WHEN epitype IN (2, 5) AND delplac_1 IN ('1', '5', '6') THEN '3'
     WHEN epitype IN (3, 6) AND delplac_1 IN ('1', '5', '6') THEN '4'
     WHEN epitype IN (2, 5) THEN '1'
     WHEN epitype IN (3, 6) THEN '2'
     ELSE '9' END AS maternity_episode_type FROM inpatient_episodes
