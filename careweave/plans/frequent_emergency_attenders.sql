-- People with at least five emergency attendances in a financial year.
SELECT person_id_deid, fyear, count(*) AS attendances, count(DISTINCT procode3) AS providers,
       min(arrivaldate) AS first_arrival, max(arrivaldate) AS last_arrival
FROM emergency_attendances WHERE person_id_deid IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
