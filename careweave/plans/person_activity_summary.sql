-- Each person's activity per year across the three settings.
WITH e AS (
  SELECT person_id_deid, fyear, 'apc' AS src,
         CASE WHEN susspellid IS NOT NULL AND susspellid <> '-1' THEN susspellid END AS spell
  FROM inpatient_episodes
  UNION ALL SELECT person_id_deid, fyear, 'opa', NULL FROM outpatient_appointments
  UNION ALL SELECT person_id_deid, fyear, 'aae', NULL FROM emergency_attendances)
SELECT person_id_deid, fyear,
       count(*) FILTER (WHERE src = 'apc') AS inpatient_episodes,
       count(*) FILTER (WHERE src = 'opa') AS outpatient_appointments,
       count(*) FILTER (WHERE src = 'aae') AS emergency_attendances,
       count(DISTINCT spell) AS spells
FROM e WHERE person_id_deid IS NOT NULL GROUP BY ALL
