"""Delimited yearly extracts: headers, lines, typed fields and quarantine.

An extract year is a folder ``<code>_<fyear>`` holding a one-line header
file ``<code>_<fyear>_headers.txt`` and headerless data files under
``data/``. Fields are separated by ``|`` before 2019/20 and ``,`` from then.
The same parsing serves files read with ``spark.read.text`` and lines already
stored in a table (``path``, ``line_no``, ``line``).

Parsing is done with Spark expressions on the split line rather than the CSV
reader, so the rules are exact and shared with the quarantine check: an
empty or missing field is null, surplus fields are ignored, and a field that
is not a valid value of its column's type (int and bigint: optional sign and
digits in range; float: a plain decimal number; date: a real calendar date
written ``yyyy-MM-dd``) is null when loaded and a ``bad_value`` when checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careweave.sources import catalog

# Whole-value patterns; \z (not $) so a trailing line break does not pass.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

COMMA_FROM_FYEAR = 201920

# Legacy names that load under their current names when the header lacks them.
LEGACY_AREA_NAMES = (("soal", "lsoa01"), ("soam", "msoa01"))
# Inpatient names that always load under a corrected spelling.
INPATIENT_RENAMES = (
    ("my_dob", "mydob"),
    ("pctorgig02", "pctorig02"),
    ("pctorgig06", "pctorig06"),
    ("respect06", "respct06"),
)
# Legacy area columns that loading removes from a header whose soal keeps its name.
DROPPED_LEGACY = ("soal", "soam")

CATALOGUE_OF = {"apc": "inpatient", "opa": "outpatient", "ae": "emergency"}


# A separator and the field after it; separators inside double quotes belong to the field.
QUOTED_FIELD = r'[%s]("[^"]*+(?:""[^"]*+)*+"(?=[%s]|\z)|[^%s]*)'


def split_fields(line: Column, fyear: Column, quoted: bool = False) -> Column:
    """Split a line on its year's separator, keeping empty trailing fields.

    With ``quoted``, a separator within double quotes does not split;
    :func:`unquoted` gives the value of such a field.
    """
    if quoted:
        pipes, commas = (
            F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(QUOTED_FIELD % (sep, sep, sep)), F.lit(1))
            for sep in "|,"
        )
        return F.when(fyear < COMMA_FROM_FYEAR, pipes).otherwise(commas)
    return F.when(fyear < COMMA_FROM_FYEAR, F.split(line, r"\|", -1)).otherwise(F.split(line, ",", -1))


def unquoted(field: Column) -> Column:
    """What a field's double quotes enclose, with doubled quotes undone; other fields unchanged."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).otherwise(field)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_headers(headers: DataFrame) -> DataFrame:
    """One row per name of each header, named as the loader will name it.

    Input columns ``path`` and ``header``. Output: ``path``, ``dataset``,
    ``fyear``, ``position`` (1-based), ``source_name`` (white space removed),
    ``column_name`` and ``dropped``.
    """
    dataset = F.substring_index("path", "_", 1)
    fyear = F.regexp_extract("path", r"^[^_/]+_([0-9]{6})", 1).cast("int")
    exploded = headers.select(
        "path",
        dataset.alias("dataset"),
        fyear.alias("fyear"),
        F.posexplode(split_fields(F.col("header"), fyear)).alias("_pos", "_raw"),
    )
    lowered = exploded.select(
        "path", "dataset", "fyear",
        (F.col("_pos") + 1).cast("int").alias("position"),
        _strip(F.col("_raw")).alias("source_name"),
    ).withColumn("_name", F.lower("source_name"))
    # Emergency slots: pad a one-digit suffix, and read a bare trailing
    # underscore as slot 02.
    padded = F.regexp_replace(F.regexp_replace("_name", r"_([0-9])$", "_0$1"), r"_$", "_02")
    named = lowered.withColumn("_name", F.when(F.col("dataset") == "ae", padded).otherwise(F.col("_name")))
    per_header = Window.partitionBy("path")
    name = F.col("_name")
    for legacy, current in LEGACY_AREA_NAMES:
        has_current = F.max((F.col("_name") == current).cast("int")).over(per_header) == 1
        name = F.when((F.col("_name") == legacy) & ~has_current, F.lit(current)).otherwise(name)
    for old, new in INPATIENT_RENAMES:
        name = F.when((F.col("dataset") == "apc") & (F.col("_name") == old), F.lit(new)).otherwise(name)
    resolved = named.withColumn("column_name", name)
    keeps_soal = F.max(F.col("column_name") == "soal").over(per_header)
    return resolved.select(
        "path", "dataset", "fyear", "position", "source_name", "column_name",
        (F.col("column_name").isin(*DROPPED_LEGACY) & keeps_soal).alias("dropped"),
    )


def read_header_files(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Header files of extract folders as ``path``/``header`` rows; ``*`` stands for all folders."""
    base = root.rstrip("/")
    names = [f"{base}/{folder}/{folder}_headers.txt" for folder in folders]
    return spark.read.text(names, wholetext=True).select(
        F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("path"), F.col("value").alias("header")
    )


def read_data_files(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Data lines of extract folders, in one scan, as ``path``/``line_no``/``line`` rows.

    Large files are read in blocks. A line's number is its place in its block
    plus the lines of the file's earlier blocks, so no file passes through one
    task; what is joined back is one row for each block.
    """
    base = root.rstrip("/")
    rows = spark.read.text([f"{base}/{folder}/data" for folder in folders]).select(
        F.regexp_extract("_metadata.file_path", r"([^/]+/data/[^/]+)$", 1).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    starts = blocks.select("path", "_block", (before - F.col("_first") + 1).alias("_shift"))
    return rows.join(F.broadcast(starts), ["path", "_block"]).select(
        "path", (F.col("_id") + F.col("_shift")).alias("line_no"), "line"
    )


def resolve_header(headers: DataFrame, folder: str) -> list[tuple[str, bool]]:
    """Ordered ``(column_name, dropped)`` names of one folder's header.

    The header is a single line, so its parsed names come to the driver to
    shape the load's projection.
    """
    rows = (
        parse_headers(headers.where(F.col("path").startswith(f"{folder}/")))
        .select("position", "column_name", "dropped")
        .collect()
    )
    if not rows:
        raise FileNotFoundError(f"no header for extract folder {folder}")
    return [(r["column_name"], r["dropped"]) for r in sorted(rows, key=lambda r: r["position"])]


def typed_field(field: Column, spark_type: str) -> Column:
    """Convert a raw field to ``spark_type``; invalid values become null."""
    if spark_type == "string":
        return field
    if spark_type in ("int", "bigint"):
        return F.when(field.rlike(INT_PATTERN), field.try_cast(spark_type))
    if spark_type == "float" or spark_type.startswith("decimal"):
        return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast(spark_type))
    if spark_type == "date":
        return F.when(field.rlike(DATE_PATTERN), field.try_cast("date"))
    raise ValueError(f"unsupported catalogue type {spark_type}")


def raw_field(fields: Column, position: int) -> Column:
    """The 1-based field of a split line; empty or missing gives null."""
    value = F.try_element_at(fields, F.lit(position))
    return F.when(value != "", value)


def parse_lines(lines: DataFrame, names: list[str], types: dict[str, str], fyear: int) -> DataFrame:
    """Typed columns from raw lines, one per header name, in header order."""
    fields = split_fields(F.col("line"), F.lit(fyear))
    with_fields = lines.select(fields.alias("_fields"))
    return with_fields.select(
        *[
            typed_field(raw_field(F.col("_fields"), i + 1), types.get(name, "string")).alias(name)
            for i, name in enumerate(names)
        ]
    )


def _field_is_bad(raw: Column, spark_type: Column) -> Column:
    """A non-empty field that is not a valid value of its (data-driven) type."""
    checks = F.when(spark_type == "string", F.lit(False))
    for type_name in ("int", "bigint", "float", "decimal(10,0)", "date"):
        checks = checks.when(spark_type == type_name, typed_field(raw, type_name).isNull())
    return raw.isNotNull() & (raw != "") & F.coalesce(checks.otherwise(F.lit(False)), F.lit(False))


def line_problems(lines: DataFrame, headers: DataFrame, quoted: bool = False) -> DataFrame:
    """Lines that would not load cleanly, with the reason.

    ``short`` when a line has fewer fields than its header has names,
    ``long`` when it has more, else ``bad_value`` with the first column (by
    position) whose non-empty field is not a valid value of its type. Names
    the catalogue does not know are checked as text.

    Each line's fields are exploded with their positions and checked against
    a broadcast ``(folder, position) -> (name, type)`` layout built from the
    headers (one row per header name), all in compiled expressions. Only what
    is wrong with a line is kept, so clean lines are never shuffled.
    """
    spark = lines.sparkSession
    parsed = parse_headers(headers)
    type_rows = [
        (code, name, spark_type)
        for code, catalogue_name in CATALOGUE_OF.items()
        for name, spark_type in catalog.column_types(catalogue_name).items()
    ]
    types = spark.createDataFrame(type_rows, "dataset string, column_name string, spark_type string")
    layout = parsed.join(F.broadcast(types), ["dataset", "column_name"], "left").select(
        F.substring_index("path", "/", 1).alias("folder"),
        "fyear",
        "position",
        "column_name",
        F.coalesce("spark_type", F.lit("string")).alias("spark_type"),
    )
    widths = layout.groupBy("folder", "fyear").agg(F.count(F.lit(1)).cast("int").alias("names"))
    split = lines.select("path", "line_no", "line", F.substring_index("path", "/", 1).alias("folder")).join(
        F.broadcast(widths), "folder"
    ).select("path", "line_no", "folder", "names", split_fields(F.col("line"), F.col("fyear"), quoted).alias("_all"))
    fields = split.select(
        "path", "line_no", "folder", "names", F.size("_all").alias("fields"), F.posexplode("_all").alias("_pos", "_raw")
    ).withColumn("position", (F.col("_pos") + 1).cast("int"))
    value = unquoted(F.col("_raw")) if quoted else F.col("_raw")
    wrong_width = F.when(F.col("fields") < F.col("names"), "short").when(F.col("fields") > F.col("names"), "long")
    problem = F.when(wrong_width.isNotNull() & (F.col("_pos") == 0), wrong_width).when(
        wrong_width.isNull() & _field_is_bad(value, F.coalesce("spark_type", F.lit("string"))), F.lit("bad_value")
    )
    found = fields.join(F.broadcast(layout.drop("fyear")), ["folder", "position"], "left").select(
        "path", "line_no", "position", problem.alias("reason"), "column_name", "fields"
    ).where(F.col("reason").isNotNull())
    first = F.min(F.struct("position", "reason", "column_name", "fields")).alias("_first")
    return found.groupBy("path", "line_no").agg(first).select(
        "path", "line_no", "_first.reason",
        F.when(F.col("_first.reason") == "bad_value", F.col("_first.column_name")).alias("column_name"),
        "_first.fields",
    )
