-- Emergency attendances followed by an emergency admission that day or the next.
WITH a AS (SELECT fyear, procode3, person_id_deid, arrivaldate FROM emergency_attendances
           WHERE person_id_deid IS NOT NULL AND arrivaldate IS NOT NULL),
adm AS (SELECT DISTINCT person_id_deid, admidate FROM inpatient_episodes
        WHERE starts_with(admimeth, '2') AND person_id_deid IS NOT NULL AND admidate IS NOT NULL)
SELECT fyear, procode3, count(*) AS attendances,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM adm WHERE adm.person_id_deid = a.person_id_deid
                                       AND adm.admidate IN (a.arrivaldate, a.arrivaldate + 1))) AS admitted
FROM a GROUP BY ALL
