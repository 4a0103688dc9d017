"""Jobs about hospital stays (spells) built on the end-of-spell flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.functions.classify import (
    NO_SPELL,
    admission_group,
    is_emergency_admission,
    is_spell_end_candidate,
)
from careweave.operators import linkage
from careweave.operators import spells as ops
from careweave.session import materialize
from careweave.sources import tables

# Percentile sketch accuracy: rank error at most 1/10000 of a group's size.
QUANTILE_ACCURACY = 10000
READMISSION_DAYS = 30


def _stays(spark: SparkSession, root: str, carry) -> DataFrame:
    return ops.last_episodes(tables.read_inpatient(spark, root), carry)


def flag_last_episode(spark: SparkSession, root: str) -> DataFrame:
    """Every inpatient row with ``last_episode_in_spell``."""
    df = tables.read_inpatient(spark, root).select(
        "epikey", "fyear", "procode3", "susspellid", "epistat", "admidate", "disdate",
        "dismeth", "epistart", "epiorder", "epiend",
    )
    return ops.flag_last_episode(df).select(
        "epikey", "fyear", "procode3", "susspellid", ops.FLAG
    )


def spells_by_admission_group(spark: SparkSession, root: str) -> DataFrame:
    """Completed stays per year and provider of their last episode, by admission group."""
    stays = _stays(spark, root, ["fyear", "procode3", "admimeth"])
    group = admission_group("admimeth")
    counts = stays.groupBy("fyear", "procode3").agg(
        F.count_if(group == "elective").alias("elective"),
        F.count_if(group == "emergency").alias("emergency"),
        F.count_if(group == "other").alias("other"),
    )
    return counts.orderBy("fyear", "procode3")


def _stay_lengths(spark: SparkSession, root: str) -> DataFrame:
    stays = _stays(spark, root, ["fyear", "procode3", "admidate", "disdate"])
    return stays.select("fyear", "procode3", ops.stay_length_days().alias("los")).where(
        F.col("los").isNotNull()
    )


def bed_days_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Stays, bed days, same-day and negative-length stays per year and provider."""
    return _stay_lengths(spark, root).groupBy("fyear", "procode3").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("los").cast("bigint").alias("bed_days"),
        F.count_if(F.col("los") == 0).alias("same_day"),
        F.count_if(F.col("los") < 0).alias("negative"),
    )


def length_of_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile stay length per year and provider.

    A mergeable quantile sketch per group keeps memory bounded however
    large a provider's year is; each returned value is a length that occurs.
    """
    q = F.percentile_approx("los", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _stay_lengths(spark, root)
        .groupBy("fyear", "procode3")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
        .select(
            "fyear", "procode3", "stays",
            F.col("q")[0].cast("int").alias("p50_los"),
            F.col("q")[1].cast("int").alias("p90_los"),
        )
    )


def emergency_readmissions_30d(spark: SparkSession, root: str) -> DataFrame:
    """Discharges followed by an emergency readmission within 30 days, per year and provider."""
    stays = materialize(
        _stays(spark, root, ["fyear", "procode3", "person_id_deid", "admidate", "disdate", "admimeth"])
    )
    index = stays.where(F.col("person_id_deid").isNotNull() & F.col("disdate").isNotNull()).select(
        "susspellid", "fyear", "procode3", "person_id_deid", "disdate"
    )
    later = stays.where(is_emergency_admission("admimeth")).select("susspellid", "person_id_deid", "admidate")
    flagged = linkage.readmitted_within(index, later, READMISSION_DAYS)
    return flagged.groupBy("fyear", "procode3").agg(
        F.count(F.lit(1)).alias("discharges"),
        F.count_if("readmitted").alias("readmitted"),
    )


def spell_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per spell: episodes, years, providers, dates, length, person and last provider.

    A single aggregate per spell: the last episode is the maximum of a
    struct that puts eligible episodes first, so no join is needed.
    """
    df = tables.read_inpatient(spark, root).where(
        F.col("susspellid").isNotNull() & (F.col("susspellid") != NO_SPELL)
    )
    last = F.max(
        F.struct(
            is_spell_end_candidate().alias("eligible"),
            *[F.col(c) for c in (*ops.ORDERING, *ops.TIE_BREAK)],
        )
    )
    # Years and providers per spell come from small domains, so their sets
    # stay small; two distinct counts would instead triple the shuffled rows.
    summary = df.groupBy("susspellid").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.size(F.collect_set("fyear")).cast("bigint").alias("fyears"),
        F.size(F.collect_set("procode3")).cast("bigint").alias("providers"),
        F.min("admidate").alias("admidate"),
        F.max("disdate").alias("disdate"),
        F.min("person_id_deid").alias("person_id_deid"),
        last.alias("_last"),
    )
    return summary.select(
        "susspellid", "episodes", "fyears", "providers", "admidate", "disdate",
        F.datediff("disdate", "admidate").alias("los_days"),
        "person_id_deid",
        F.when(F.col("_last.eligible"), F.col("_last.procode3")).alias("last_procode3"),
    )


def _flagged_stays(spark: SparkSession, root: str) -> DataFrame:
    """Flagged spells with person and dates as the spell summary gives them.

    Written once, since the linkage steps read the stays several times.
    """
    summary = spell_summary(spark, root).where(F.col("last_procode3").isNotNull())
    return materialize(summary.select("susspellid", "person_id_deid", "admidate", "disdate"))


def days_since_previous_discharge(spark: SparkSession, root: str) -> DataFrame:
    """Days from the same person's previous discharge to each stay's admission."""
    stays = _flagged_stays(spark, root)
    found = linkage.previous_discharge(stays)
    return found.select(
        "susspellid", "person_id_deid", "admidate",
        F.col("previous_stay").alias("previous_susspellid"),
        F.datediff("admidate", "previous_disdate").alias("gap_days"),
    )


def continuous_inpatient_spells(spark: SparkSession, root: str) -> DataFrame:
    """Chains of a person's stays that run into each other (transfers, readmissions next day)."""
    chained = linkage.continuous_chains(_flagged_stays(spark, root))
    return chained.select(
        "susspellid", "person_id_deid", "chain_id", "chain_size", "chain_admidate", "chain_disdate"
    )
