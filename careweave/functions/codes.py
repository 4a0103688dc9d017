"""Clinical code expressions (ICD-10 diagnoses and OPCS-4 procedures).

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. A null code gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careweave.functions.util import as_column

# A code whose first five characters are a capital letter and four digits keeps
# five characters; any other code keeps four.
_FIVE_CHARACTER_CODE = r"^[A-Z][0-9]{4}"


def clean_code(code) -> Column:
    """Shorten a diagnosis or procedure code to its reporting length.

    ``M4500A`` becomes ``M4500`` and ``I10X-`` becomes ``I10X``. The value is
    not trimmed, upper-cased or stripped of dots: ``I21.9`` becomes ``I21.``
    and ``m4500`` becomes ``m450``. Codes shorter than the cut are unchanged.
    """
    c = as_column(code)
    return (
        F.when(c.rlike(_FIVE_CHARACTER_CODE), F.substring(c, 1, 5))
        .otherwise(F.substring(c, 1, 4))
    )


def is_valid_inpatient_procedure(code) -> Column:
    """True when a raw inpatient procedure code starts with a capital A-Z.

    Null, a leading space, a digit, ``-``, ``&`` and lower case all fail.
    The result is never null.
    """
    c = as_column(code)
    return F.coalesce(c.rlike(r"^[A-Z]"), F.lit(False))


def is_valid_outpatient_procedure(code) -> Column:
    """True when a raw outpatient procedure is one capital and three digits.

    Codes starting ``X99`` (the 'no procedure' filler) fail, as do five
    character codes, lower case and junk such as ``-``. Never null.
    """
    c = as_column(code)
    return F.coalesce(
        (F.length(c) == 4) & c.rlike(r"^[A-Z][0-9]{3}") & ~c.startswith("X99"),
        F.lit(False),
    )


def is_well_formed_code(code) -> Column:
    """True when a raw diagnosis is a capital, three digits and at most two more characters."""
    c = as_column(code)
    return F.coalesce(
        (F.length(c) >= 4) & (F.length(c) <= 6) & c.rlike(r"^[A-Z][0-9]{3}"),
        F.lit(False),
    )
