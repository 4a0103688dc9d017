-- Keys repeated in the person-id sidecar or the discharge-method patch.
SELECT 'person_tokens' AS source, dataset, fyear, record_key, count(*) AS rows,
       count(DISTINCT tokenid) + max(CASE WHEN tokenid IS NULL THEN 1 ELSE 0 END) AS "values"
FROM person_tokens GROUP BY dataset, fyear, record_key HAVING count(*) > 1
UNION ALL
SELECT 'dismeth_patch', 'apc', fyear, epikey, count(*),
       count(DISTINCT dismeth) + max(CASE WHEN dismeth IS NULL THEN 1 ELSE 0 END)
FROM dismeth_patch GROUP BY fyear, epikey HAVING count(*) > 1
