"""Column-level conforming of yearly layouts into one table shape.

These are projections only (renames, drops, casts and literal columns), so
Catalyst folds a whole chain of them into the scan's single projection.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.functions.dates import financial_year_number

LEGACY_AREA_NAMES = (("soal", "lsoa01"), ("soam", "msoa01"))
INPATIENT_RENAMES = (
    ("my_dob", "mydob"),
    ("pctorgig02", "pctorig02"),
    ("pctorgig06", "pctorig06"),
    ("respect06", "respct06"),
)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by name in one projection; absent names are ignored."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def alias_legacy_columns(df: DataFrame, dataset: str) -> DataFrame:
    """``soal``/``soam`` become ``lsoa01``/``msoa01`` unless those exist; inpatient spelling fixes."""
    mapping = {old: new for old, new in LEGACY_AREA_NAMES if old in df.columns and new not in df.columns}
    if dataset == "inpatient":
        mapping.update({old: new for old, new in INPATIENT_RENAMES if old in df.columns})
    return rename_columns(df, mapping)


def pad_slot_suffix(name: str) -> str:
    """``diag_1`` -> ``diag_01``; a bare trailing underscore reads as slot 02."""
    name = re.sub(r"_([0-9])$", r"_0\1", name)
    return re.sub(r"_$", "_02", name)


def pad_slot_suffixes(df: DataFrame) -> DataFrame:
    """Emergency layouts: zero-pad one-digit slot suffixes."""
    return rename_columns(df, {c: pad_slot_suffix(c) for c in df.columns})


def lowercase_columns(df: DataFrame) -> DataFrame:
    return rename_columns(df, {c: c.lower() for c in df.columns})


# Columnar feed columns delivered with a ``_derived`` suffix.
FEED_DERIVED = {
    "inpatient": (
        "acscflag", "admidate", "disdate", "disreadydate", "elecdate", "epiend",
        "epistart", "rttperend", "rttperstart",
    ),
    "outpatient": ("apptdate", "dnadate", "rttperstart", "rttperend"),
}
# Feed delivery bookkeeping, not activity data.
FEED_BOOKKEEPING = ("fileid", "period", "subperiod", "sourcesystem", "fyear")


def conform_feed_columns(df: DataFrame, dataset: str) -> DataFrame:
    """Strip ``_derived``, rename the person token and drop feed bookkeeping.

    A ``<name>_derived`` column is renamed only where ``<name>`` is absent.
    """
    mapping = {"token_person_id": "person_id_deid"}
    for base in FEED_DERIVED.get(dataset, ()):
        if f"{base}_derived" in df.columns and base not in df.columns:
            mapping[f"{base}_derived"] = base
    renamed = rename_columns(df, mapping)
    return renamed.drop(*[c for c in FEED_BOOKKEEPING if c in renamed.columns])


# Feed columns sent as text that hold numbers.
FEED_INT_COLUMNS = {
    "inpatient": (
        "activage", "admiage", "anagest", "delonset", "epistat", "epitype", "fae",
        "fae_emergency", "fce", "fde", "partyear", "spelbgin",
    ),
    "outpatient": ("apptage", "partyear"),
}
FEED_FLOAT_COLUMNS = (
    "imd04", "imd04c", "imd04ed", "imd04em", "imd04hd", "imd04hs", "imd04i",
    "imd04ia", "imd04ic", "imd04le", "imd04rk",
)


def lenient_int(c) -> F.Column:
    """Text to int the lenient way: white space trimmed, a fractional part dropped, junk null."""
    digits = F.regexp_extract(F.trim(F.col(c).cast("string")), r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def lenient_float(c) -> F.Column:
    return F.trim(F.col(c).cast("string")).try_cast("float")


def cast_columns(df: DataFrame, ints: Iterable[str], floats: Iterable[str]) -> DataFrame:
    """Cast listed columns that are present, in one projection."""
    ints, floats = set(ints), set(floats)
    out = []
    for c in df.columns:
        if c in ints:
            out.append(lenient_int(c).alias(c))
        elif c in floats:
            out.append(lenient_float(c).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def conform_to_catalogue(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast every known column to its catalogue type, so years merge on read.

    Text numbers convert leniently (white space trimmed, a fractional part
    dropped for whole-number types); a value that does not convert is null.
    Unknown columns pass unchanged.
    """
    current = dict(df.dtypes)
    out = []
    for c in df.columns:
        wanted = types.get(c)
        if wanted is None or current[c] == wanted:
            out.append(F.col(f"`{c}`"))
        elif wanted in ("int", "bigint") and current[c] == "string":
            out.append(lenient_int(c).cast(wanted).alias(c))
        elif current[c] == "string":
            out.append(F.trim(F.col(f"`{c}`")).try_cast(wanted).alias(c))
        else:
            out.append(F.col(f"`{c}`").try_cast(wanted).alias(c))
    return df.select(*out)


def stamp_financial_year(df: DataFrame, year: int) -> DataFrame:
    """Set int ``fyear`` for the financial year starting in ``year``, replacing any value."""
    base = df.drop("fyear") if "fyear" in df.columns else df
    return base.withColumn("fyear", F.lit(financial_year_number(year)).cast("int"))


def rebase_record_key(df: DataFrame, key: str, offset: int) -> DataFrame:
    """Add ``offset`` to a numeric text key, as text; a non-numeric key becomes null."""
    rebased = (F.col(key).try_cast("bigint") + F.lit(offset)).cast("string")
    return df.withColumn(key, rebased)


def drop_legacy_geography(df: DataFrame) -> DataFrame:
    """Drop ``soal`` and ``soam`` when ``soal`` kept its legacy name."""
    if "soal" in df.columns:
        return df.drop("soal", "soam")
    return df


def resolve_first_operation(df: DataFrame, year: int, from_year: int = 2019) -> DataFrame:
    """Outpatient ``1stoperation`` becomes ``opertn_01`` from 2019 and is dropped before."""
    if "1stoperation" not in df.columns:
        return df
    if year >= from_year:
        return rename_columns(df, {"1stoperation": "opertn_01"})
    return df.drop("1stoperation")


def drop_by_pattern(df: DataFrame, prefixes: Sequence[str] = (), suffixes: Sequence[str] = ()) -> DataFrame:
    """Drop every column whose name starts or ends with one of the patterns."""
    doomed = [
        c for c in df.columns
        if any(c.startswith(p) for p in prefixes) or any(c.endswith(s) for s in suffixes)
    ]
    return df.drop(*doomed)


OUTPATIENT_SECONDARY_PREFIXES = ("diag_3_", "diag_4_", "opertn_3_", "opertn_4_")
OUTPATIENT_SECONDARY_SUFFIXES = ("count",)
EMERGENCY_CODED_PREFIXES = ("diag", "treat", "invest")


def _slot_names(family: str, slots: int, padded: bool = True) -> list[str]:
    return [f"{family}{i:02d}" if padded else f"{family}{i}" for i in range(1, slots + 1)]


BIRTH_FAMILIES = ("biresus", "birordr", "birstat", "birweit", "delmeth", "delplac", "delstat", "gestat", "sexbaby")


def repeating_group_columns(dataset: str) -> list[str]:
    """Columns that the long child tables carry instead of the parent table."""
    if dataset == "inpatient":
        names = _slot_names("diag_", 20) + _slot_names("opertn_", 24) + _slot_names("opdate_", 24)
        for family in BIRTH_FAMILIES:
            names += _slot_names(f"{family}_", 9, padded=False)
        return names
    if dataset == "outpatient":
        return _slot_names("diag_", 12) + _slot_names("opertn_", 24)
    raise ValueError(dataset)


def drop_repeating_groups(df: DataFrame, dataset: str) -> DataFrame:
    """Drop a dataset's repeating groups (and any ``opdate_`` column); absent names are ignored."""
    doomed = set(repeating_group_columns(dataset))
    doomed |= {c for c in df.columns if c.startswith("opdate_")}
    return df.drop(*[c for c in df.columns if c in doomed])


def union_years(*frames: DataFrame) -> DataFrame:
    """Stack years with different layouts; a column a year lacks is null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def sort_columns(df: DataFrame) -> DataFrame:
    """Columns in alphabetical order, as wide tables are stored."""
    return df.select(*[F.col(f"`{c}`") for c in sorted(df.columns)])
