-- Every person's contacts in order of date, dataset and record key.
WITH flag_input AS (SELECT *, coalesce(epistat = 3 AND admidate IS NOT NULL AND disdate IS NOT NULL AND dismeth IS NOT NULL AND dismeth <> '8' AND susspellid IS NOT NULL AND susspellid <> '-1', false) AS eligible FROM inpatient_episodes),
flag_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN eligible THEN susspellid END
    ORDER BY epistart DESC NULLS LAST, epiorder DESC NULLS LAST, epiend DESC NULLS LAST,
             epikey DESC, fyear DESC, procode3 DESC) AS rn
  FROM flag_input),
flagged AS (SELECT *, eligible AND rn = 1 AS last_episode_in_spell FROM flag_ranked),
contacts AS (
  SELECT DISTINCT person_id_deid, 'aae' AS dataset, aekey AS record_key, arrivaldate AS contact_date FROM emergency_attendances
  UNION SELECT person_id_deid, 'apc', susspellid, admidate FROM flagged WHERE last_episode_in_spell
  UNION SELECT person_id_deid, 'opa', attendkey, apptdate FROM outpatient_appointments WHERE attended IN ('5', '6')),
single AS (SELECT * FROM contacts WHERE person_id_deid IS NOT NULL AND contact_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dataset, record_key ORDER BY person_id_deid, contact_date) = 1)
SELECT person_id_deid, CAST(row_number() OVER history AS INTEGER) AS contact_no, dataset, record_key, contact_date,
       lag(dataset) OVER history AS previous_dataset, CAST(contact_date - lag(contact_date) OVER history AS INTEGER) AS days_since_previous
FROM single WINDOW history AS (PARTITION BY person_id_deid ORDER BY contact_date, dataset, record_key)
