"""careweave: hospital activity refining on Apache Spark.

The library turns yearly inpatient, outpatient and emergency extracts into
analysis tables and reports. Every transform is a plain function from
DataFrame to DataFrame built from Spark's own expressions, so Catalyst plans,
prunes and pushes down the whole chain.

Layout:

* ``functions`` -- column expressions (code cleaning, financial years,
  admission and maternity classes).
* ``sources`` -- readers for activity tables, delimited extracts, columnar
  feeds, sidecars and rule sets, and the table writers.
* ``operators`` -- DataFrame transforms: slot unpivots, deprivation bands,
  spell flags, comorbidity scoring, enrichment joins.
* ``plans`` -- whole jobs that read a folder of tables and return a result.
* ``streaming`` -- incremental counts over arriving records.
"""

__version__ = "0.1.0"
