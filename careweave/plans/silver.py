"""Silver jobs: refine each bronze table and write the analysis tables.

Every silver table is partitioned by ``fyear`` and ``procode3`` (episodes
also by ``last_episode_in_spell``, scores by ``type`` and ``score_type``)
and overwritten whole on each run, so a rerun gives the same tables. The
refresh jobs write a dataset's tables in data order: comorbidity scores are
computed from the diagnoses table written in the same run, never from an
older copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.functions.classify import admission_group, is_finished_episode
from careweave.functions.codes import clean_code
from careweave.operators import comorbidity, conform, deprivation, slots, spells
from careweave.session import stable_work_path
from careweave.sources import sinks, tables

BASE_PARTITIONS = ("fyear", "procode3")
EPISODE_PARTITIONS = ("fyear", "procode3", "last_episode_in_spell")
SCORE_PARTITIONS = ("fyear", "procode3", "type", "score_type")


def unflagged_inpatient_episodes(bronze: DataFrame) -> DataFrame:
    """Bronze inpatient rows narrowed, with cleaned codes and bands; each year by itself."""
    narrowed = conform.drop_repeating_groups(bronze, "inpatient")
    cleaned = narrowed.withColumns({c: clean_code(c) for c in ("alcdiag", "cause") if c in narrowed.columns})
    return deprivation.attach_deprivation(cleaned, "admidate")


def inpatient_episodes(bronze: DataFrame) -> DataFrame:
    """Silver episodes with the spell flag, which looks across years."""
    return spells.flag_last_episode(unflagged_inpatient_episodes(bronze))


def outpatient_appointments(bronze: DataFrame) -> DataFrame:
    """Bronze outpatient rows narrowed, with deprivation bands."""
    narrowed = conform.drop_repeating_groups(bronze, "outpatient")
    return deprivation.attach_deprivation(narrowed, "apptdate")


def emergency_attendances(bronze: DataFrame) -> DataFrame:
    """Bronze emergency rows without coded groups, with deprivation bands."""
    narrowed = conform.drop_by_pattern(bronze, conform.EMERGENCY_CODED_PREFIXES)
    return deprivation.attach_deprivation(narrowed, "arrivaldate")


def write_and_read(spark: SparkSession, df: DataFrame, target: str, by) -> DataFrame:
    """Write a silver table and return it read back, in the frame's column order."""
    schema = df.schema
    sinks.write_partitioned(df, target, by)
    return sinks.read_partitioned(spark, target, schema).select(*[F.col(f"`{c}`") for c in df.columns])


@dataclass
class SilverTables:
    """Paths of one dataset's silver tables below a store folder."""

    store: str

    def path(self, name: str) -> str:
        return f"{self.store.rstrip('/')}/{name}"


def silver_store(spark: SparkSession, store: str | None, label: str, root: str) -> SilverTables:
    """The given store, or one folder for each root below the shared work folder, so that reruns replace its tables."""
    return SilverTables(store or stable_work_path(spark, label, root))


# ---- jobs -------------------------------------------------------------------


def build_inpatient_episodes_silver(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the silver episode table and return it."""
    out = silver_store(spark, store, "inpatient_silver", root)
    episodes = inpatient_episodes(tables.read_inpatient(spark, root))
    return write_and_read(spark, episodes, out.path("apc"), EPISODE_PARTITIONS)


def build_outpatient_silver(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the silver appointment table and return it."""
    out = silver_store(spark, store, "outpatient_silver", root)
    appointments = outpatient_appointments(tables.read_outpatient(spark, root))
    return write_and_read(spark, appointments, out.path("opa"), BASE_PARTITIONS)


def build_emergency_silver(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the silver attendance table and return it."""
    out = silver_store(spark, store, "emergency_silver", root)
    attendances = emergency_attendances(tables.read_emergency(spark, root))
    return write_and_read(spark, attendances, out.path("aae"), BASE_PARTITIONS)


def write_inpatient_silver(spark: SparkSession, bronze: DataFrame, rules: DataFrame, out: SilverTables) -> dict[str, DataFrame]:
    """Write the five inpatient tables, scores from the written diagnoses, and return them by name."""
    written = {
        "apc": write_and_read(spark, inpatient_episodes(bronze), out.path("apc"), EPISODE_PARTITIONS),
        "apc_diagnoses": write_and_read(spark, slots.inpatient_diagnoses(bronze), out.path("apc_diagnoses"), BASE_PARTITIONS),
        "apc_procedures": write_and_read(spark, slots.inpatient_procedures(bronze), out.path("apc_procedures"), BASE_PARTITIONS),
        "apc_births": write_and_read(spark, slots.inpatient_births(bronze), out.path("apc_births"), BASE_PARTITIONS),
    }
    scores = comorbidity.comorbidity_scores(written["apc_diagnoses"], rules)
    written["apc_comorbidities"] = write_and_read(spark, scores, out.path("apc_comorbidities"), SCORE_PARTITIONS)
    return written


def write_outpatient_silver(spark: SparkSession, bronze: DataFrame, out: SilverTables) -> dict[str, DataFrame]:
    """Write the three outpatient tables and return them by name."""
    return {
        "opa": write_and_read(spark, outpatient_appointments(bronze), out.path("opa"), BASE_PARTITIONS),
        "opa_diagnoses": write_and_read(spark, slots.outpatient_diagnoses(bronze), out.path("opa_diagnoses"), BASE_PARTITIONS),
        "opa_procedures": write_and_read(spark, slots.outpatient_procedures(bronze), out.path("opa_procedures"), BASE_PARTITIONS),
    }


def write_emergency_silver(spark: SparkSession, bronze: DataFrame, out: SilverTables) -> dict[str, DataFrame]:
    """Write the four emergency tables and return them by name."""
    return {
        "aae": write_and_read(spark, emergency_attendances(bronze), out.path("aae"), BASE_PARTITIONS),
        "aae_diagnoses": write_and_read(spark, slots.emergency_diagnoses(bronze), out.path("aae_diagnoses"), BASE_PARTITIONS),
        "aae_investigations": write_and_read(spark, slots.emergency_investigations(bronze), out.path("aae_investigations"), BASE_PARTITIONS),
        "aae_treatments": write_and_read(spark, slots.emergency_treatments(bronze), out.path("aae_treatments"), BASE_PARTITIONS),
    }


def refresh_inpatient_silver(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild episodes, diagnoses, procedures, births and scores; return the reconciliation report.

    The report is computed over the episode table just written.
    """
    out = silver_store(spark, store, "inpatient_silver", root)
    rules = comorbidity.flatten_rules(tables.read_table(spark, root, tables.COMORBIDITY_RULES))
    return provider_reconciliation(write_inpatient_silver(spark, tables.read_inpatient(spark, root), rules, out)["apc"])


def provider_reconciliation(episodes: DataFrame) -> DataFrame:
    """Finished episodes, admissions and the admission-group split per year and provider."""
    group = admission_group("admimeth")
    return episodes.where(is_finished_episode()).groupBy("fyear", "procode3").agg(
        F.count(F.lit(1)).alias("fce"),
        F.sum("fae").cast("bigint").alias("fae"),
        F.count_if(group == "elective").alias("fae_elective"),
        F.count_if(group == "emergency").alias("fae_emergency"),
        F.count_if(group == "other").alias("fae_other"),
    )


def _counts(table: DataFrame) -> DataFrame:
    return table.groupBy("fyear", "procode3").agg(F.count(F.lit(1)).alias("count"))


def refresh_outpatient_silver(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild appointments, diagnoses and procedures; return appointment counts."""
    out = silver_store(spark, store, "outpatient_silver", root)
    return _counts(write_outpatient_silver(spark, tables.read_outpatient(spark, root), out)["opa"])


def refresh_emergency_silver(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild attendances, diagnoses, investigations and treatments; return attendance counts."""
    out = silver_store(spark, store, "emergency_silver", root)
    return _counts(write_emergency_silver(spark, tables.read_emergency(spark, root), out)["aae"])
