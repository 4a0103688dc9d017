"""Data-quality jobs over the activity tables and their lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.functions.codes import clean_code, is_well_formed_code
from careweave.functions.dates import financial_year_of_date
from careweave.session import checked_broadcast, materialize
from careweave.sources import tables

ACTIVITY_TABLES = (tables.INPATIENT, tables.OUTPATIENT, tables.EMERGENCY)
# Years for which districts are recoded through the district lookup.
DISTRICT_RECODE_FYEARS = (200910, 201415)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def diagnosis_code_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw diagnosis value with its cleaned code, count and well-formedness.

    Values are counted with a partial aggregate before the shuffle, so a
    value that fills a large share of all cells costs one row per task.
    """
    def cells(df: DataFrame, names: list[str]) -> DataFrame:
        present = [F.col(n) for n in names if n in df.columns]
        return df.select(F.explode(F.array(*present)).alias("raw")).where(F.col("raw").isNotNull())

    inpatient_names = [f"diag_{i:02d}" for i in range(1, 21)] + ["alcdiag", "cause"]
    outpatient_names = [f"diag_{i:02d}" for i in range(1, 13)]
    values = cells(tables.read_inpatient(spark, root), inpatient_names).unionByName(
        cells(tables.read_outpatient(spark, root), outpatient_names)
    )
    counts = values.groupBy("raw").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select(
        "raw", clean_code("raw").alias("cleaned"), "occurrences", is_well_formed_code("raw").alias("well_formed")
    )


# Null counts per aggregate: whole-stage code generation stops above 100
# fields, so wide tables are profiled in chunks, each reading only its own
# columns from the scan.
NULL_PROFILE_CHUNK = 60


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and nulls of every column per table and financial year.

    Each chunk of columns is one compiled aggregate over a pruned scan; the
    per-column rows are then unpivoted from the small per-year results.
    """
    frames = []
    for name in ACTIVITY_TABLES:
        df = tables.read_table(spark, root, name)
        columns = df.columns
        for start in range(0, len(columns), NULL_PROFILE_CHUNK):
            chunk = columns[start:start + NULL_PROFILE_CHUNK]
            aggs = [F.count(F.lit(1)).alias("rows")] + [
                F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(chunk)
            ]
            per_year = df.groupBy("fyear").agg(*aggs)
            pairs = F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                for i, c in enumerate(chunk)
            ])
            frames.append(
                per_year.select(F.lit(name).alias("table_name"), "fyear", "rows", F.inline(pairs))
                .select("table_name", "column_name", "fyear", "rows", "nulls")
            )
    return _union(frames)


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeated rows per table and financial year.

    Exact, without shuffling every row in full: rows are first counted per
    ``(fyear, two independent 64-bit row hashes)``, a narrow aggregate
    folded on the map side. A hash group of one row is certainly a distinct
    row. Only rows in groups of two or more (copies, or in principle a hash
    collision) are regrouped by their full content to count their distinct
    rows exactly; the candidate groups are broadcast after a size check.
    """
    frames = []
    for name in ACTIVITY_TABLES:
        df = tables.read_table(spark, root, name)
        row = [F.col(f"`{c}`") for c in df.columns]
        hashed = df.select("*", F.xxhash64(*row).alias("_h1"), F.hash(*row).cast("bigint").alias("_h2"))
        groups = materialize(
            hashed.groupBy("fyear", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
        )
        per_year = groups.groupBy("fyear").agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count_if(F.col("_n") == 1).alias("_singles"),
        )
        candidates = groups.where(F.col("_n") > 1).select("fyear", "_h1", "_h2")
        repeated = (
            hashed.join(checked_broadcast(candidates), ["fyear", "_h1", "_h2"], "left_semi")
            .drop("_h1", "_h2")
            .distinct()
            .groupBy("fyear")
            .agg(F.count(F.lit(1)).alias("_distinct_repeated"))
        )
        counted = per_year.join(repeated, "fyear", "left").select(
            "fyear", "rows",
            (F.col("_singles") + F.coalesce(F.col("_distinct_repeated"), F.lit(0))).alias("distinct_rows"),
        )
        frames.append(
            counted.select(
                F.lit(name).alias("table_name"), "fyear", "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return _union(frames)


def record_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Inpatient keys found in more than one financial year."""
    df = tables.read_inpatient(spark, root)
    per_key = df.groupBy("epikey").agg(
        F.count_distinct("fyear").alias("years"),
        F.count(F.lit(1)).alias("rows"),
        F.min("fyear").alias("first_fyear"),
        F.max("fyear").alias("last_fyear"),
    )
    return per_key.where(F.col("years") > 1)


def late_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes whose end date falls outside the financial year they were delivered in."""
    df = tables.read_inpatient(spark, root).where(F.col("epiend").isNotNull())
    dated = df.select("epikey", "fyear", "epiend", financial_year_of_date("epiend").alias("date_fyear"))
    return dated.where(F.col("date_fyear") != F.col("fyear")).select(
        "epikey", "fyear", "epiend", "date_fyear",
        ((F.col("date_fyear") / 100).cast("int") - (F.col("fyear") / 100).cast("int")).alias("years_apart"),
    )


def unmapped_area_codes(spark: SparkSession, root: str) -> DataFrame:
    """District and region codes in inpatient activity that the lookups cannot recode.

    Codes are counted first (a few thousand rows), then anti-joined with
    the size-checked, broadcast lookups.
    """
    df = tables.read_inpatient(spark, root)
    first, last = DISTRICT_RECODE_FYEARS
    districts = (
        df.where(F.col("fyear").between(first, last) & F.col("resladst").isNotNull())
        .groupBy((F.col("fyear") / 100).cast("int").alias("year"), F.col("resladst").alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    district_lookup = tables.read_table(spark, root, tables.DISTRICT_LOOKUP).select(
        "year", F.col("resladst").alias("code")
    ).distinct()
    unmapped_districts = districts.join(checked_broadcast(district_lookup), ["year", "code"], "left_anti")
    regions = (
        df.where(F.col("resgor").isNotNull())
        .groupBy(F.col("resgor").alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    region_lookup = tables.read_table(spark, root, tables.REGION_LOOKUP).select(F.col("resgor").alias("code")).distinct()
    unmapped_regions = regions.join(checked_broadcast(region_lookup), "code", "left_anti")
    return unmapped_districts.select(F.lit("district").alias("lookup"), "year", "code", "rows").unionByName(
        unmapped_regions.select(F.lit("region").alias("lookup"), F.lit(None).cast("int").alias("year"), "code", "rows")
    )
