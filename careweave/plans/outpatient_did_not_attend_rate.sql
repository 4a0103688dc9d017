-- Share of seen or missed appointments that were missed ('3', '7'), by year, provider and specialty.
SELECT fyear, procode3, tretspef, count(*) AS appointments,
       count(*) FILTER (attended IN ('3', '7')) AS not_attended,
       count(*) FILTER (attended IN ('3', '7')) / count(*)::DOUBLE AS rate
FROM outpatient_appointments WHERE attended IN ('3', '5', '6', '7') GROUP BY ALL
