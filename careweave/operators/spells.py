"""Hospital stays (spells) and the end-of-spell flag.

A spell is the stay made of one or more episodes sharing ``susspellid``;
spells cross financial years and providers. Among a spell's eligible
episodes (:func:`is_spell_end_candidate`), the last one is the first when
ordered by ``epistart``, ``epiorder``, ``epiend`` and ``epikey`` (as text),
all descending with nulls last.

The last episode is found with an aggregate, not a window over the spell:
``max`` over a struct of the ordering columns (nulls compare lowest, which
is exactly 'descending, nulls last') runs partially on the map side, so a
spell id that holds a large share of all rows still reaches the shuffle as
one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.functions.classify import is_spell_end_candidate
from careweave.session import join_by_shuffle

ORDERING = ("epistart", "epiorder", "epiend", "epikey")
# Rows tied on the ordering are told apart by year and provider.
TIE_BREAK = ("fyear", "procode3")
FLAG = "last_episode_in_spell"


def last_episodes(episodes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per spell: the spell's last eligible episode.

    Returns ``susspellid``, the ordering columns and ``carry`` columns of that
    episode. Among episodes tied on all four ordering columns any one is
    returned (the tie is broken by the carried values).
    """
    extra = list(TIE_BREAK) + [c for c in carry if c not in ORDERING + TIE_BREAK and c != "susspellid"]
    top = F.max(F.struct(*ORDERING, *extra)).alias("top")
    return (
        episodes.where(is_spell_end_candidate())
        .groupBy("susspellid")
        .agg(top)
        .select("susspellid", *[F.col(f"top.{c}").alias(c) for c in (*ORDERING, *extra)])
    )


def _tuple_keys(eligible: F.Column) -> list[F.Column]:
    """Non-null keys that identify a row's (spell, ordering tuple) for joining.

    Ineligible rows are keyed by their own record key instead of a spell, so
    rows with no spell spread out rather than meeting in one task. Nullable
    ordering columns become a value and an is-null marker, so equal keys
    mean equal tuples with nulls equal.
    """
    keys = [
        eligible.alias("_k_eligible"),
        F.when(eligible, F.col("susspellid")).otherwise(F.col("epikey")).alias("_k_spell"),
    ]
    for c in (*ORDERING, *TIE_BREAK):
        keys.append(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_k_{c}"))
        keys.append(F.col(c).isNull().alias(f"_n_{c}"))
    return keys


def flag_last_episode(episodes: DataFrame) -> DataFrame:
    """Add boolean ``last_episode_in_spell`` to every row.

    Exactly one eligible row per spell is true, even among exact copies;
    every other row is false. No step puts a whole spell in one task:

    1. each spell's winning ordering tuple comes from a map-side-combined
       aggregate (one small row per spell);
    2. rows are left-joined to the winners on the spell *and* the full
       ordering tuple, so the shuffle spreads a hot spell's rows by tuple;
    3. a numbering window over the same keys (reusing the join's
       partitioning) keeps one row among copies of the winner, the same one
       on every run.

    Only copies of one episode share a task.
    """
    key = [*ORDERING, *TIE_BREAK]
    eligible = is_spell_end_candidate()
    winners = (
        episodes.where(eligible)
        .groupBy("susspellid")
        .agg(F.max(F.struct(*key)).alias("_w"))
        .select("susspellid", *[F.col(f"_w.{c}").alias(c) for c in key])
        .select(*_tuple_keys(F.lit(True)), F.lit(True).alias("_wins"))
    )
    keyed = episodes.select("*", *_tuple_keys(eligible))
    join_keys = [c for c in winners.columns if c != "_wins"]
    joined = join_by_shuffle(keyed, winners, join_keys, "left")
    content = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(episodes.columns)])
    copies = Window.partitionBy(*join_keys).orderBy(content)
    flag = F.coalesce(F.col("_wins"), F.lit(False)) & (F.row_number().over(copies) == 1)
    return joined.select(*[F.col(f"`{c}`") for c in episodes.columns], flag.alias(FLAG))


def stay_length_days() -> F.Column:
    """``disdate - admidate`` in days, null when either is null."""
    return F.datediff(F.col("disdate"), F.col("admidate"))
