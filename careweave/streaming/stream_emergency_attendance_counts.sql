-- Final running counts per provider and arrival date.
SELECT procode3, arrivaldate, count(*) AS attendances, count(*) FILTER (WHERE depdur > 240) AS waits_over_4h
FROM emergency_attendances WHERE arrivaldate IS NOT NULL GROUP BY ALL
