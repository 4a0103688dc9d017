-- Recorded babies, weighed, low weight and multiple births per year and provider.
WITH b AS (
  SELECT * FROM (
    SELECT epikey, fyear, procode3,
         UNNEST([biresus_1, biresus_2, biresus_3, biresus_4, biresus_5, biresus_6, biresus_7, biresus_8, biresus_9]) AS biresus,
         UNNEST([birordr_1, birordr_2, birordr_3, birordr_4, birordr_5, birordr_6, birordr_7, birordr_8, birordr_9]) AS birordr,
         UNNEST([birstat_1, birstat_2, birstat_3, birstat_4, birstat_5, birstat_6, birstat_7, birstat_8, birstat_9]) AS birstat,
         UNNEST([birweit_1, birweit_2, birweit_3, birweit_4, birweit_5, birweit_6, birweit_7, birweit_8, birweit_9]) AS birweit,
         UNNEST([delmeth_1, delmeth_2, delmeth_3, delmeth_4, delmeth_5, delmeth_6, delmeth_7, delmeth_8, delmeth_9]) AS delmeth,
         UNNEST([delplac_1, delplac_2, delplac_3, delplac_4, delplac_5, delplac_6, delplac_7, delplac_8, delplac_9]) AS delplac,
         UNNEST([delstat_1, delstat_2, delstat_3, delstat_4, delstat_5, delstat_6, delstat_7, delstat_8, delstat_9]) AS delstat,
         UNNEST([gestat_1, gestat_2, gestat_3, gestat_4, gestat_5, gestat_6, gestat_7, gestat_8, gestat_9]) AS gestat,
         UNNEST([sexbaby_1, sexbaby_2, sexbaby_3, sexbaby_4, sexbaby_5, sexbaby_6, sexbaby_7, sexbaby_8, sexbaby_9]) AS sexbaby
    FROM inpatient_episodes)
  WHERE biresus IS NOT NULL OR birordr IS NOT NULL OR birstat IS NOT NULL OR birweit IS NOT NULL OR delmeth IS NOT NULL OR delplac IS NOT NULL OR delstat IS NOT NULL OR gestat IS NOT NULL OR sexbaby IS NOT NULL)
SELECT fyear, procode3, count(*) AS babies, count(birweit) AS weighed,
       count(*) FILTER (WHERE birweit < 2500) AS low_weight,
       count(*) FILTER (WHERE birordr IS NOT NULL AND birordr <> '1') AS multiple
FROM b GROUP BY ALL
