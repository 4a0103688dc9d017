"""Episode classifications used by the reports and the spell flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careweave.functions.util import as_column, null_safe

# Patient classes counted as ordinary, day-case and regular-day admissions.
FINISHED_PATIENT_CLASSES = ("1", "2", "5")
# Episode status meaning 'finished'.
FINISHED_STATUS = 3
# Discharge method meaning the stay has not ended.
STAY_NOT_ENDED = "8"
# Spell id used for 'no spell'.
NO_SPELL = "-1"


def is_finished_episode() -> Column:
    """Finished consultant episode: ``fce = 1``, ``epistat = 3``, class 1, 2 or 5.

    Never null, so it can feed ``count_if`` and ``where`` alike.
    """
    return null_safe(
        (F.col("fce") == 1)
        & (F.col("epistat") == FINISHED_STATUS)
        & F.col("classpat").isin(*FINISHED_PATIENT_CLASSES)
    )


def is_spell_end_candidate() -> Column:
    """Whether an episode may close its spell.

    Finished status, both admission and discharge dates present, a discharge
    method present and not 'not ended', and a real spell id. Never null.
    """
    return null_safe(
        (F.col("epistat") == FINISHED_STATUS)
        & F.col("admidate").isNotNull()
        & F.col("disdate").isNotNull()
        & F.col("dismeth").isNotNull()
        & (F.col("dismeth") != STAY_NOT_ENDED)
        & F.col("susspellid").isNotNull()
        & (F.col("susspellid") != NO_SPELL)
    )


def admission_group(admimeth="admimeth") -> Column:
    """``emergency`` for methods starting 2, ``elective`` for 1, else ``other``."""
    first = F.substring(as_column(admimeth), 1, 1)
    return (
        F.when(first == "2", F.lit("emergency"))
        .when(first == "1", F.lit("elective"))
        .otherwise(F.lit("other"))
    )


def is_emergency_admission(admimeth="admimeth") -> Column:
    """True when the admission method starts with 2. Never null."""
    return null_safe(as_column(admimeth).startswith("2"))


# Delivery places that count as a hospital setting for the maternity class.
MATERNITY_HOSPITAL_PLACES = ("1", "5", "6")
# Episode types: delivery episodes and birth episodes.
DELIVERY_EPISODE_TYPES = (2, 5)
BIRTH_EPISODE_TYPES = (3, 6)


def maternity_episode_type() -> Column:
    """Maternity episode type as text, derived from the first delivery slot.

    Null unless the episode is finished (``epistat = 3``), of class 1, 2 or 5
    and has a delivery method. Delivery episodes (type 2 or 5) give ``'3'``
    in a hospital place (1, 5, 6) and ``'1'`` elsewhere; birth episodes
    (type 3 or 6) give ``'4'`` and ``'2'``; any other type gives ``'9'``.
    """
    eligible = null_safe(
        (F.col("epistat") == FINISHED_STATUS)
        & F.col("classpat").isin(*FINISHED_PATIENT_CLASSES)
        & F.col("delmeth_1").isNotNull()
    )
    in_hospital = null_safe(F.col("delplac_1").isin(*MATERNITY_HOSPITAL_PLACES))
    epitype = F.col("epitype")
    delivery = null_safe(epitype.isin(*DELIVERY_EPISODE_TYPES))
    birth = null_safe(epitype.isin(*BIRTH_EPISODE_TYPES))
    return (
        F.when(~eligible, F.lit(None).cast("string"))
        .when(delivery & in_hospital, F.lit("3"))
        .when(birth & in_hospital, F.lit("4"))
        .when(delivery, F.lit("1"))
        .when(birth, F.lit("2"))
        .otherwise(F.lit("9"))
    )
