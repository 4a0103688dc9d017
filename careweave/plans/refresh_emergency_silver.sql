-- Attendance counts per year and provider of the rebuilt attendance table.
SELECT fyear, procode3, count(*) AS count FROM emergency_attendances GROUP BY ALL
