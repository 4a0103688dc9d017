"""Wide-to-long reshaping of numbered column groups.

Activity rows carry repeating groups as numbered columns (``diag_01`` to
``diag_20``, ``opertn_01``/``opdate_01`` pairs, nine birth families ``_1`` to
``_9``). :func:`unpivot_slots` turns one such group into rows with a single
scan: each row becomes an array of slot structs and ``inline`` expands it, so
there is no union of per-slot projections and no shuffle. A slot column that
the input lacks reads as a typed null, so older layouts still reshape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.functions.codes import (
    clean_code,
    is_valid_inpatient_procedure,
    is_valid_outpatient_procedure,
)


def slot_name(family: str, slot: int, padded: bool = True) -> str:
    """``diag_`` and 3 give ``diag_03``; unpadded families give ``birweit_3``."""
    return f"{family}{slot:02d}" if padded else f"{family}{slot}"


def _slot_column(df: DataFrame, name: str, data_type: str) -> Column:
    if name in df.columns:
        return F.col(name).cast(data_type)
    return F.lit(None).cast(data_type)


def unpivot_slots(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[tuple[str, str, str]],
    slots: int,
    order_col: str | None,
    padded: bool = True,
    keep: str = "any",
    required: str | None = None,
) -> DataFrame:
    """Stack numbered column groups into one row per filled slot.

    ``fields`` lists ``(output name, column family, type)``; slot ``i`` of a
    family is ``family`` followed by ``i`` (two digits when ``padded``).
    ``order_col`` names the int slot number column (None to leave it out);
    gaps are not renumbered. A slot is kept when any field is non-null
    (``keep="any"``) or, with ``required``, when that field is non-null.
    Repeated input rows give repeated output rows.
    """
    types = {out: data_type for out, _, data_type in fields}
    structs = []
    for i in range(1, slots + 1):
        members = []
        if order_col is not None:
            members.append(F.lit(i).cast("int").alias(order_col))
        for out, family, data_type in fields:
            members.append(_slot_column(df, slot_name(family, i, padded), data_type).alias(out))
        structs.append(F.struct(*members))
    long = df.select(*[F.col(k) for k in keys], F.inline(F.array(*structs)))
    if required is not None:
        return long.where(F.col(required).isNotNull())
    if keep == "any":
        condition = None
        for out in types:
            test = F.col(out).isNotNull()
            condition = test if condition is None else (condition | test)
        return long.where(condition)
    return long


INPATIENT_KEYS = ("epikey", "fyear", "procode3")
OUTPATIENT_KEYS = ("attendkey", "fyear", "procode3")
EMERGENCY_KEYS = ("aekey", "fyear", "procode3")

INPATIENT_DIAGNOSIS_SLOTS = 20
INPATIENT_PROCEDURE_SLOTS = 24
BIRTH_SLOTS = 9
OUTPATIENT_DIAGNOSIS_SLOTS = 12
OUTPATIENT_PROCEDURE_SLOTS = 24
# The emergency tables carry twelve slots; the twelfth is read only on request.
EMERGENCY_DEFAULT_SLOTS = 11

# The nine birth families, in output order, with their types.
BIRTH_FIELDS = (
    ("biresus", "biresus_", "string"),
    ("birordr", "birordr_", "string"),
    ("birstat", "birstat_", "string"),
    ("birweit", "birweit_", "int"),
    ("delmeth", "delmeth_", "string"),
    ("delplac", "delplac_", "string"),
    ("delstat", "delstat_", "string"),
    ("gestat", "gestat_", "int"),
    ("sexbaby", "sexbaby_", "string"),
)


def inpatient_diagnoses(bronze: DataFrame) -> DataFrame:
    """One row per filled ``diag_NN`` (1-20) with the code cleaned."""
    long = unpivot_slots(
        bronze, INPATIENT_KEYS, [("diagnosis", "diag_", "string")],
        INPATIENT_DIAGNOSIS_SLOTS, "diag_order", required="diagnosis",
    )
    return long.withColumn("diagnosis", clean_code("diagnosis"))


def inpatient_procedures(bronze: DataFrame) -> DataFrame:
    """One row per valid ``opertn_NN`` (1-24), cleaned, with its ``opdate_NN``.

    A procedure is valid when the raw code starts with a capital letter; the
    date is kept when null.
    """
    long = unpivot_slots(
        bronze, INPATIENT_KEYS,
        [("date", "opdate_", "date"), ("procedure_code", "opertn_", "string")],
        INPATIENT_PROCEDURE_SLOTS, "procedure_order", keep="all",
    )
    return long.where(is_valid_inpatient_procedure("procedure_code")).select(
        *INPATIENT_KEYS, "date",
        clean_code("procedure_code").alias("procedure_code"), "procedure_order",
    )


def inpatient_births(bronze: DataFrame) -> DataFrame:
    """One row per birth slot (1-9) with any of its nine fields filled."""
    return unpivot_slots(
        bronze, INPATIENT_KEYS, BIRTH_FIELDS, BIRTH_SLOTS, None, padded=False, keep="any",
    )


def outpatient_diagnoses(bronze: DataFrame) -> DataFrame:
    """One row per filled ``diag_NN`` (1-12) with the code cleaned."""
    long = unpivot_slots(
        bronze, OUTPATIENT_KEYS, [("diagnosis", "diag_", "string")],
        OUTPATIENT_DIAGNOSIS_SLOTS, "diag_order", required="diagnosis",
    )
    return long.withColumn("diagnosis", clean_code("diagnosis"))


def outpatient_procedures(bronze: DataFrame) -> DataFrame:
    """One row per strictly valid ``opertn_NN`` (1-24), code unchanged."""
    long = unpivot_slots(
        bronze, OUTPATIENT_KEYS, [("procedure_code", "opertn_", "string")],
        OUTPATIENT_PROCEDURE_SLOTS, "procedure_order", keep="all",
    )
    return long.where(is_valid_outpatient_procedure("procedure_code")).select(
        *OUTPATIENT_KEYS, "procedure_code", "procedure_order",
    )


def _emergency_group(bronze: DataFrame, family: str, value: str, order: str, slots: int) -> DataFrame:
    return unpivot_slots(
        bronze, EMERGENCY_KEYS, [(value, family, "string")], slots, order, required=value,
    ).select(*EMERGENCY_KEYS, order, value)


def emergency_diagnoses(bronze: DataFrame, slots: int = EMERGENCY_DEFAULT_SLOTS) -> DataFrame:
    """One row per filled ``diag_NN`` up to ``slots``; codes are not cleaned."""
    return _emergency_group(bronze, "diag_", "diagnosis", "diag_order", slots)


def emergency_investigations(bronze: DataFrame, slots: int = EMERGENCY_DEFAULT_SLOTS) -> DataFrame:
    """One row per filled ``invest_NN`` up to ``slots``."""
    return _emergency_group(bronze, "invest_", "investigation", "investigation_order", slots)


def emergency_treatments(bronze: DataFrame, slots: int = EMERGENCY_DEFAULT_SLOTS) -> DataFrame:
    """One row per filled ``treat_NN`` up to ``slots``."""
    return _emergency_group(bronze, "treat_", "treatment", "treatment_order", slots)
