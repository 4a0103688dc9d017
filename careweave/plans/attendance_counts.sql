-- Emergency attendances per year and provider.
SELECT fyear, procode3, count(*) AS count FROM emergency_attendances GROUP BY ALL
