"""Links between one person's records over time.

Range and as-of conditions ("an admission within 30 days of a discharge",
"the latest discharge before this admission") are not equi-joins. A plain
self-join on the person would pair every record of a person with every
other, which explodes for a person id that covers many records (an unknown
person placeholder, say). These operators instead:

* turn a bounded range into an equi-join on ``(person, time bucket)``
  after pre-aggregating the looked-up side per ``(person, date)``, so each
  lookup row meets at most two buckets' worth of distinct dates;
* answer unbounded prefix questions (the latest discharge so far, the
  furthest reach so far, chains opened so far) in two levels: a window over
  the person's *months* (bounded by the calendar, not the data) and a
  window within each ``(person, month)``, so one person's history is spread
  over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.session import join_by_shuffle

EPOCH = "1970-01-01"


def day_number(date_col) -> F.Column:
    """Days since 1970-01-01."""
    return F.datediff(F.col(date_col) if isinstance(date_col, str) else date_col, F.lit(EPOCH).cast("date"))


def readmitted_within(
    index_stays: DataFrame,
    later_stays: DataFrame,
    days: int,
    person: str = "person_id_deid",
    stay: str = "susspellid",
) -> DataFrame:
    """Flag index stays followed by another stay starting within ``days`` of discharge.

    ``index_stays`` needs ``person``, ``stay`` and ``disdate``;
    ``later_stays`` needs ``person``, ``stay`` and ``admidate``. A later
    stay counts when it is a different stay of the same person and its
    ``admidate`` lies in ``[disdate, disdate + days]``. Adds boolean
    ``readmitted`` to every index stay; the row count is unchanged.
    """
    width = days + 1
    # Distinct admission days per person, with enough to exclude the index
    # stay itself: how many stays start that day and the smallest one.
    starts = (
        later_stays.where(F.col(person).isNotNull() & F.col("admidate").isNotNull())
        .groupBy(person, "admidate")
        .agg(F.count(F.lit(1)).alias("n"), F.min(stay).alias("only_stay"))
    )
    bucket = F.floor(day_number("admidate") / width)
    # A start in bucket b can answer an index stay whose discharge is in
    # bucket b or b - 1: [d, d + days] never spans more than two buckets.
    visible = starts.select(
        person,
        F.explode(F.array(bucket, bucket - 1)).alias("_bucket"),
        F.struct("admidate", "n", "only_stay").alias("start"),
    )
    candidates = visible.groupBy(person, "_bucket").agg(F.collect_list("start").alias("starts"))
    keyed = index_stays.withColumn(
        "_bucket",
        F.when(F.col(person).isNotNull(), F.floor(day_number("disdate") / width)),
    )
    joined = join_by_shuffle(keyed, candidates, [person, "_bucket"], "left")
    hit = F.exists(
        F.coalesce(F.col("starts"), F.array()),
        lambda s: (s["admidate"] >= F.col("disdate"))
        & (s["admidate"] <= F.date_add(F.col("disdate"), days))
        & ((s["n"] > 1) | (s["only_stay"] != F.col(stay))),
    )
    return joined.select(*index_stays.columns, F.coalesce(hit, F.lit(False)).alias("readmitted"))


def arrivals_followed_by_admission(
    arrivals: DataFrame,
    admissions: DataFrame,
    days_after: int = 1,
    person: str = "person_id_deid",
) -> DataFrame:
    """Flag arrivals with an admission of the same person that day or up to ``days_after`` later.

    ``arrivals`` needs ``person`` and ``arrivaldate``; ``admissions`` needs
    ``person`` and ``admidate``. The admission side is reduced to distinct
    ``(person, arrival day it answers)`` pairs before the join, so the join
    never multiplies arrivals. Adds boolean ``admitted``.
    """
    answered = (
        admissions.where(F.col(person).isNotNull() & F.col("admidate").isNotNull())
        .select(person, "admidate").distinct()
        .select(
            person,
            F.explode(
                F.transform(F.sequence(F.lit(0), F.lit(days_after)), lambda k: F.date_sub("admidate", k))
            ).alias("arrivaldate"),
        )
        .distinct()
        .withColumn("admitted", F.lit(True))
    )
    joined = join_by_shuffle(arrivals, answered, [person, "arrivaldate"], "left")
    return joined.select(*arrivals.columns, F.coalesce("admitted", F.lit(False)).alias("admitted"))


def _month_number(date_col: str) -> F.Column:
    return F.year(date_col) * 12 + F.month(date_col)


def previous_discharge(stays: DataFrame, person: str = "person_id_deid", stay: str = "susspellid") -> DataFrame:
    """For each stay, the same person's other stay with the latest discharge on or before its admission.

    ``stays`` has one row per ``stay`` with ``person``, ``admidate`` and
    ``disdate``. Ties on the discharge date go to the larger stay id (text
    order). Adds ``previous_stay`` and ``previous_disdate`` (null when there
    is none, or when person or admission date is null).

    Candidates are ordered by the key ``(disdate, stay)``. Let ``A`` be the
    best candidate with ``disdate <= admidate``. When ``A`` is the stay
    itself, the answer is instead the best candidate with a key strictly
    below the stay's own key; both are as-of lookups over one sorted set.
    """
    known = stays.where(F.col(person).isNotNull())
    discharges = known.where(F.col("disdate").isNotNull()).select(
        person, F.col("disdate").alias("_date"), F.lit(0).alias("_kind"), F.col(stay).alias("_stay"),
    )
    admissions = known.where(F.col("admidate").isNotNull()).select(
        person, F.col("admidate").alias("_date"), F.lit(1).alias("_kind"), F.col(stay).alias("_stay"),
    )
    events = discharges.unionByName(admissions).withColumn("_month", _month_number("_date"))
    key = F.when(F.col("_kind") == 0, F.struct(F.col("_date").alias("date"), F.col("_stay").alias("stay")))

    # Level 1: best discharge per (person, month), then the best over all
    # earlier months through a window whose rows are months.
    monthly = events.groupBy(person, "_month").agg(F.max(key).alias("_month_best"))
    by_month = Window.partitionBy(person).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = monthly.select(person, "_month", F.max("_month_best").over(by_month).alias("_earlier"))

    # Level 2: within a (person, month), discharges sort before admissions
    # on the same day, and discharges of one day by stay id.
    within = Window.partitionBy(person, "_month").orderBy("_date", "_kind", "_stay")
    in_month = events.select(
        "*",
        F.max(key).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.max(key).over(within.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    local = join_by_shuffle(in_month, earlier, [person, "_month"], "left")

    best_at_admission = local.where(F.col("_kind") == 1).select(
        F.col("_stay").alias(stay), F.greatest("_upto", "_earlier").alias("_a")
    )
    best_below_own = local.where(F.col("_kind") == 0).select(
        F.col("_stay").alias(stay), F.greatest("_before", "_earlier").alias("_b")
    )
    answer = (
        F.when(F.col("_a").isNull(), F.lit(None))
        .when(F.col("_a.stay") != F.col(stay), F.col("_a"))
        .otherwise(F.col("_b"))
    )
    found = join_by_shuffle(best_at_admission, best_below_own, stay, "left").select(stay, answer.alias("_prev"))
    return (
        join_by_shuffle(stays, found, stay, "left")
        .select(
            *stays.columns,
            F.col("_prev.stay").alias("previous_stay"),
            F.col("_prev.date").alias("previous_disdate"),
        )
    )


def continuous_chains(stays: DataFrame, person: str = "person_id_deid", stay: str = "susspellid") -> DataFrame:
    """Group a person's stays that run into each other into chains.

    Two stays are linked when one's ``admidate`` lies between the other's
    ``admidate`` and ``disdate + 1`` day inclusive; chains are the connected
    groups. With a person's stays sorted by admission (longer reach first on
    the same day, then stay id), a stay opens a new chain exactly when its
    admission lies after the furthest ``disdate + 1`` reached by the stays
    before it. A stay without person or dates is a chain of its own. Adds
    ``chain_id`` (smallest stay id of the chain in text order),
    ``chain_size``, ``chain_admidate`` and ``chain_disdate``.

    Both running values (furthest reach so far, chains opened so far) are
    prefix results over a person's sorted stays. Each is split in two: a
    window over the person's admission months (at most one row per calendar
    month) carries what earlier months contribute, and a window within each
    ``(person, month)`` adds the month's own stays. So no task holds a whole
    person's history, and chain statistics come from an aggregate joined
    back on ``(person, chain)``.
    """
    complete = F.col(person).isNotNull() & F.col("admidate").isNotNull() & F.col("disdate").isNotNull()
    linked = stays.where(complete).select(
        *stays.columns,
        F.date_add("disdate", 1).alias("_reach"),
        _month_number("admidate").alias("_month"),
    )
    months = Window.partitionBy(person).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    in_month = Window.partitionBy(person, "_month").orderBy(F.col("admidate"), F.col("_reach").desc(), F.col(stay))

    reach_by_month = linked.groupBy(person, "_month").agg(F.max("_reach").alias("_month_reach"))
    earlier_reach = reach_by_month.select(
        person, "_month", F.max("_month_reach").over(months).alias("_earlier_reach")
    )
    with_reach = join_by_shuffle(linked, earlier_reach, [person, "_month"], "left").withColumn(
        "_prev_reach",
        F.greatest(
            F.col("_earlier_reach"),
            F.max("_reach").over(in_month.rowsBetween(Window.unboundedPreceding, -1)),
        ),
    )
    opens = with_reach.withColumn(
        "_opens",
        F.when(F.col("_prev_reach").isNull() | (F.col("admidate") > F.col("_prev_reach")), 1).otherwise(0),
    )
    opens_by_month = opens.groupBy(person, "_month").agg(F.sum("_opens").alias("_month_opens"))
    earlier_opens = opens_by_month.select(
        person, "_month", F.sum("_month_opens").over(months).alias("_earlier_opens")
    )
    numbered = join_by_shuffle(opens, earlier_opens, [person, "_month"], "left").withColumn(
        "_chain",
        F.coalesce(F.col("_earlier_opens"), F.lit(0))
        + F.sum("_opens").over(in_month.rowsBetween(Window.unboundedPreceding, 0)),
    )
    chain_stats = numbered.groupBy(person, "_chain").agg(
        F.min(stay).alias("chain_id"),
        F.count(F.lit(1)).alias("chain_size"),
        F.min("admidate").alias("chain_admidate"),
        F.max("disdate").alias("chain_disdate"),
    )
    chained = join_by_shuffle(numbered, chain_stats, [person, "_chain"]).select(
        *stays.columns, "chain_id", "chain_size", "chain_admidate", "chain_disdate"
    )
    alone = stays.where(~F.coalesce(complete, F.lit(False))).select(
        *stays.columns,
        F.col(stay).alias("chain_id"),
        F.lit(1).cast("bigint").alias("chain_size"),
        F.col("admidate").alias("chain_admidate"),
        F.col("disdate").alias("chain_disdate"),
    )
    return chained.unionByName(alone)
