-- Appointments and first appointments per year, provider and attendance status.
SELECT fyear, procode3, attended, count(*) AS appointments,
       count(*) FILTER (WHERE firstatt = '1') AS first_appointments
FROM outpatient_appointments GROUP BY ALL
