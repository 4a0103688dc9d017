-- Share of timed emergency attendances departing within four hours.
SELECT fyear, procode3, count(*) AS attendances, count(depdur) AS timed,
       count(*) FILTER (WHERE depdur <= 240) AS within_4h,
       CASE WHEN count(depdur) > 0 THEN CAST(count(*) FILTER (WHERE depdur <= 240) AS DOUBLE) / count(depdur) END AS share_within_4h
FROM emergency_attendances GROUP BY ALL
