"""Bronze jobs: load yearly extracts into one wide table per dataset.

Delimited years (to 2020/21, emergency every year) go through
:func:`ingest_csv_year`; columnar feed years (from 2021/22, inpatient and
outpatient) through :func:`ingest_feed_year`. Which steps a year needs is
decided from the dataset and year alone (:mod:`careweave.datasets`).

Inputs come from an :class:`ExtractSources`: either stored tables (header
rows, line rows, sidecars and lookups under one root) or the raw files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave import datasets as ds
from careweave.functions.classify import maternity_episode_type
from careweave.functions.dates import financial_year_number
from careweave.operators import conform, enrich
from careweave.session import new_work_path
from careweave.sources import catalog, extracts, sinks, tables


@dataclass
class ExtractSources:
    """Where a load finds its headers, lines, sidecars and lookups."""

    headers: DataFrame        # path, header
    lines: DataFrame          # path, line (line_no optional)
    person_tokens: DataFrame  # record_key, tokenid, dataset, fyear
    dismeth_patch: DataFrame  # epikey, dismeth, fyear
    district_lookup: DataFrame  # year, resladst, resladst_ons
    region_lookup: DataFrame    # resgor, resgor_ons

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "ExtractSources":
        def read(name: str) -> DataFrame:
            return tables.read_table(spark, root, name)

        return cls(
            headers=read(tables.EXTRACT_HEADERS),
            lines=read(tables.EXTRACT_LINES),
            person_tokens=read(tables.PERSON_TOKENS),
            dismeth_patch=read(tables.DISMETH_PATCH),
            district_lookup=read(tables.DISTRICT_LOOKUP),
            region_lookup=read(tables.REGION_LOOKUP),
        )

    def folder_lines(self, folder: str) -> DataFrame:
        return self.lines.where(F.col("path").startswith(f"{folder}/data/"))

    def tokens(self, dataset: ds.Dataset, year: int) -> DataFrame:
        return self.person_tokens.where(
            (F.col("dataset") == dataset.code) & (F.col("fyear") == financial_year_number(year))
        )

    def patch(self, year: int) -> DataFrame:
        return self.dismeth_patch.where(F.col("fyear") == financial_year_number(year))


def extract_sources_from_files(
    spark: SparkSession,
    root: str,
    folders: list[str],
    district_lookup: DataFrame,
    region_lookup: DataFrame,
) -> ExtractSources:
    """Sources read from raw extract folders below ``root``.

    Each folder has its header file and ``data/``; sidecars sit beside them
    as ``<folder>/<folder>_mpsid.parquet`` (the dataset's own key and ``tokenid``) and
    ``apc_<fyear>/apc_<fyear>_dismeth.csv.gz`` (``epikey``/``dismeth``).
    The sidecars that a year needs are read from any storage Spark reaches,
    and a missing one is an error.
    """
    base = root.rstrip("/")
    headers = extracts.read_header_files(spark, base, folders)
    lines = extracts.read_data_files(spark, base, folders)
    token_frames, patch_frames = [], []
    for folder in folders:
        code, fyear = folder.split("_")
        dataset, year = ds.BY_CODE[code], int(fyear) // 100
        tokens_path = f"{base}/{folder}/{folder}_mpsid.parquet"
        patch_path = f"{base}/{folder}/{folder}_dismeth.csv.gz"
        if ds.attaches_person_ids(dataset, year):
            token_frames.append(
                spark.read.parquet(tokens_path).select(
                    F.col(dataset.key).cast("string").alias("record_key"), F.col("tokenid").cast("string"),
                    F.lit(code).alias("dataset"), F.lit(int(fyear)).alias("fyear"),
                )
            )
        if ds.patches_discharge_method(dataset, year):
            patch_frames.append(
                spark.read.option("header", True).csv(patch_path).select(
                    "epikey", "dismeth", F.lit(int(fyear)).alias("fyear")
                )
            )
    empty_tokens = spark.createDataFrame([], "record_key string, tokenid string, dataset string, fyear int")
    empty_patch = spark.createDataFrame([], "epikey string, dismeth string, fyear int")
    return ExtractSources(
        headers=headers,
        lines=lines,
        person_tokens=reduce(lambda a, b: a.unionByName(b), token_frames, empty_tokens),
        dismeth_patch=reduce(lambda a, b: a.unionByName(b), patch_frames, empty_patch),
        district_lookup=district_lookup,
        region_lookup=region_lookup,
    )


def ingest_csv_year(
    sources: ExtractSources, dataset: ds.Dataset, year: int, quarantine: DataFrame | None = None
) -> DataFrame:
    """One delimited extract year as a bronze-shaped DataFrame.

    Steps, each only where the year's rules call for it: header names
    resolved and checked against the catalogue (unknown names fail together),
    typed fields, key rebase, person ids, discharge patch, first-operation
    column, secondary outpatient code columns, area recoding, legacy area
    columns dropped, and ``fyear`` stamped. With a ``quarantine`` (rows of
    ``path``/``line_no`` from :func:`extract_line_quarantine`), those lines
    are set aside and the clean lines load unchanged.
    """
    folder = ds.folder_name(dataset, year)
    resolved = extracts.resolve_header(sources.headers, folder)
    names = [n for n, _ in resolved]
    catalog.check_known(dataset.name, names)
    types = catalog.column_types(dataset.name)
    lines = sources.folder_lines(folder)
    if quarantine is not None:
        lines = lines.join(quarantine.select("path", "line_no"), ["path", "line_no"], "left_anti")
    df = extracts.parse_lines(lines, names, types, financial_year_number(year))
    if ds.rebases_keys(dataset, year):
        df = conform.rebase_record_key(df, dataset.key, ds.key_offset(dataset, year))
    if ds.attaches_person_ids(dataset, year):
        df = enrich.attach_person_id(df, sources.tokens(dataset, year), dataset.key)
    if ds.patches_discharge_method(dataset, year):
        df = enrich.patch_discharge_method(df, sources.patch(year))
    if dataset is ds.OUTPATIENT:
        df = conform.resolve_first_operation(df, year, ds.OUTPATIENT_SECONDARY_CODES_FROM)
        if year >= ds.OUTPATIENT_SECONDARY_CODES_FROM:
            df = conform.drop_by_pattern(
                df, conform.OUTPATIENT_SECONDARY_PREFIXES, conform.OUTPATIENT_SECONDARY_SUFFIXES
            )
    if ds.recodes_areas(year):
        if "resladst" in df.columns:
            df = enrich.recode_district(df, sources.district_lookup, year)
        if "resgor" in df.columns:
            df = enrich.recode_region(df, sources.region_lookup)
    dropped = [n for n, is_dropped in resolved if is_dropped]
    df = df.drop(*dropped)
    return conform.stamp_financial_year(df, year)


def ingest_feed_year(feed: DataFrame, dataset: ds.Dataset, year: int) -> DataFrame:
    """One financial year of a columnar feed as a bronze-shaped DataFrame.

    The feed's own year is the four-digit form (``2122``); the filter is
    written in the column's type so it reaches the Parquet scan. Names are
    lower-cased and conformed, text numbers cast leniently, ``fyear``
    stamped, and inpatient rows get their derived maternity episode type.
    """
    four_digit = financial_year_number(year) % 10000
    year_col = next(c for c in feed.columns if c.lower() == "fyear")
    df = conform.lowercase_columns(feed.where(F.col(year_col) == four_digit))
    df = conform.conform_feed_columns(df, dataset.name)
    df = conform.cast_columns(df, conform.FEED_INT_COLUMNS.get(dataset.name, ()), conform.FEED_FLOAT_COLUMNS)
    df = conform.stamp_financial_year(df, year)
    if dataset is ds.INPATIENT:
        df = df.withColumn("maternity_episode_type", maternity_episode_type())
    return df


def extract_years(headers: DataFrame, dataset: ds.Dataset) -> list[int]:
    """Calendar start years of a dataset's extract folders (header rows are metadata)."""
    parsed = headers.select(F.regexp_extract("path", rf"^{dataset.code}_([0-9]{{6}})/", 1).alias("fy"))
    fyears = sorted({int(r["fy"]) for r in parsed.where(F.col("fy") != "").distinct().collect()})
    return [fy // 100 for fy in fyears]


def backfill_years(
    spark: SparkSession,
    sources: ExtractSources,
    dataset: ds.Dataset,
    years: list[int],
    target: str,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Load each year into the bronze table at ``target`` and return the table.

    Each year is written on its own, replacing only that year, so a failed
    or corrected year is rerun alone. Every column keeps its catalogue type.
    The columns are those of the given years, in order of appearance.
    """
    types = catalog.column_types(dataset.name)
    order: dict[str, None] = {}
    for year in years:
        df = conform.conform_to_catalogue(_load_year(sources, dataset, year, feed), types)
        sinks.replace_year(df, target, financial_year_number(year))
        order |= dict.fromkeys(c for c in df.columns if c != "fyear")
    table = sinks.read_year_table(spark, target)
    return table.select(*[F.col(f"`{c}`") for c in order], "fyear")


def _load_year(sources: ExtractSources, dataset: ds.Dataset, year: int, feed: DataFrame | None) -> DataFrame:
    if feed is not None and ds.uses_feed(dataset, year):
        return ingest_feed_year(feed, dataset, year)
    return ingest_csv_year(sources, dataset, year)


def feed_years(feed: DataFrame) -> list[int]:
    """Calendar start years present in a columnar feed (its four-digit ``fyear``; metadata only)."""
    year_col = next(c for c in feed.columns if c.lower() == "fyear")
    return sorted({2000 + int(r[0]) // 100 for r in feed.select(year_col).distinct().collect() if r[0] is not None})


# ---- jobs over stored tables -------------------------------------------------


def parse_extract_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every extract header's names as the loader will name them."""
    return extracts.parse_headers(tables.read_table(spark, root, tables.EXTRACT_HEADERS))


def ingest_inpatient_csv_year(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    """One inpatient delimited year (2009/10 by default) with person ids and recoded areas."""
    return ingest_csv_year(ExtractSources.from_tables(spark, root), ds.INPATIENT, year)


def ingest_outpatient_csv_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """One outpatient delimited year (2019/20 by default)."""
    return ingest_csv_year(ExtractSources.from_tables(spark, root), ds.OUTPATIENT, year)


def ingest_emergency_csv_year(spark: SparkSession, root: str, year: int = 2011) -> DataFrame:
    """One emergency delimited year (2011/12 by default)."""
    return ingest_csv_year(ExtractSources.from_tables(spark, root), ds.EMERGENCY, year)


def ingest_inpatient_feed_year(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """One inpatient columnar feed year (2022/23 by default)."""
    feed = tables.read_table(spark, root, tables.INPATIENT_FEED)
    return ingest_feed_year(feed, ds.INPATIENT, year)


def ingest_outpatient_feed_year(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """One outpatient columnar feed year (2021/22 by default)."""
    feed = tables.read_table(spark, root, tables.OUTPATIENT_FEED)
    return ingest_feed_year(feed, ds.OUTPATIENT, year)


def backfill_emergency_bronze(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The whole emergency bronze table, loaded year by year from every extract.

    Written below ``target`` (a new folder under the shared work folder by
    default) and read back.
    """
    sources = ExtractSources.from_tables(spark, root)
    years = extract_years(sources.headers, ds.EMERGENCY)
    target = target or new_work_path(spark, "emergency_bronze")
    return backfill_years(spark, sources, ds.EMERGENCY, years, target)


def _backfill_with_feed(
    spark: SparkSession, root: str, dataset: ds.Dataset, feed_table: str, target: str | None, label: str
) -> DataFrame:
    sources = ExtractSources.from_tables(spark, root)
    feed = tables.read_table(spark, root, feed_table)
    csv_years = [y for y in extract_years(sources.headers, dataset) if not ds.uses_feed(dataset, y)]
    years = csv_years + [y for y in feed_years(feed) if ds.uses_feed(dataset, y)]
    target = target or new_work_path(spark, label)
    return backfill_years(spark, sources, dataset, years, target, feed=feed)


def backfill_inpatient_bronze(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The whole inpatient bronze table: delimited years, then feed years from 2021/22."""
    return _backfill_with_feed(spark, root, ds.INPATIENT, tables.INPATIENT_FEED, target, "inpatient_bronze")


def backfill_outpatient_bronze(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The whole outpatient bronze table: delimited years, then feed years from 2021/22."""
    return _backfill_with_feed(spark, root, ds.OUTPATIENT, tables.OUTPATIENT_FEED, target, "outpatient_bronze")


def extract_line_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Extract lines that would not load cleanly, kept in a quarantine table with the reason.

    The table is written below ``target`` (a new folder under the shared
    work folder by default) and returned as written; pass it to
    :func:`ingest_csv_year` to load only the clean lines.
    """
    problems = extracts.line_problems(
        tables.read_table(spark, root, tables.EXTRACT_LINES),
        tables.read_table(spark, root, tables.EXTRACT_HEADERS),
    )
    target = target or new_work_path(spark, "extract_quarantine")
    schema = problems.schema
    problems.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


def sidecar_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated in the person-id sidecar or the discharge patch."""
    tokens = enrich.repeated_keys(
        tables.read_table(spark, root, tables.PERSON_TOKENS), ["dataset", "fyear", "record_key"], "tokenid"
    ).select(F.lit("person_tokens").alias("source"), "dataset", "fyear", "record_key", "rows", "values")
    patch = tables.read_table(spark, root, tables.DISMETH_PATCH).withColumn("dataset", F.lit("apc"))
    patched = enrich.repeated_keys(patch, ["dataset", "fyear", "epikey"], "dismeth").select(
        F.lit("dismeth_patch").alias("source"), "dataset", "fyear",
        F.col("epikey").alias("record_key"), "rows", "values",
    )
    return tokens.unionByName(patched)
