-- Appointment counts per year and provider of the rebuilt appointment table.
SELECT fyear, procode3, count(*) AS count FROM outpatient_appointments GROUP BY ALL
