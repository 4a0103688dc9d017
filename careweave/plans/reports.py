"""Count reports over the activity tables.

All of them are grouped aggregates that Spark computes partially on the map
side, so only one row per group and task crosses the shuffle, however
skewed a provider or code is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careweave.functions.classify import (
    NO_SPELL,
    admission_group,
    is_emergency_admission,
    is_finished_episode,
    maternity_episode_type,
)
from careweave.functions.codes import clean_code
from careweave.functions.dates import start_year_of
from careweave.operators import linkage, slots
from careweave.operators import spells as spell_ops
from careweave.sources import tables

# Dataset labels used by the multi-table reports.
ACTIVITY = (
    ("apc", tables.INPATIENT),
    ("opa", tables.OUTPATIENT),
    ("aae", tables.EMERGENCY),
)
# Activity date per dataset for monthly counts.
ACTIVITY_DATES = {"apc": "epistart", "opa": "apptdate", "aae": "arrivaldate"}

FOUR_HOURS_MINUTES = 240
LOW_BIRTH_WEIGHT_GRAMS = 2500
FREQUENT_ATTENDANCES = 5
TOP_DIAGNOSES = 10
PAIR_MIN_EPISODES = 5
SKETCH_BITS = 14
AGE_BAND_WIDTH = 5
AGE_BAND_TOP = 90


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def order_report(df: DataFrame, by: list[str]) -> DataFrame:
    """Sort a small report for reading (year then provider, or provider then year)."""
    return df.orderBy(*by)


def _finished(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_inpatient(spark, root).where(is_finished_episode())


def _admission_group_counts(prefix: str):
    group = admission_group("admimeth")
    return [
        F.count_if(group == "elective").alias(f"{prefix}elective"),
        F.count_if(group == "emergency").alias(f"{prefix}emergency"),
        F.count_if(group == "other").alias(f"{prefix}other"),
    ]


def episode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Finished episodes (``fce``) and the sum of their ``fae`` flags per year and provider."""
    return _finished(spark, root).groupBy("fyear", "procode3").agg(
        F.count(F.lit(1)).alias("fce"),
        F.sum("fae").cast("bigint").alias("fae"),
    )


def episodes_by_admission_group(spark: SparkSession, root: str) -> DataFrame:
    """Finished episodes per year and provider split into elective, emergency and other.

    The three columns count episodes, not admissions, so they add up to
    ``fce``. They always exist, with 0 for an empty group.
    """
    counts = _finished(spark, root).groupBy("fyear", "procode3").agg(*_admission_group_counts("fae_"))
    return order_report(counts, ["fyear", "procode3"])


def provider_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Episode and admission counts beside their admission-group split, in one pass."""
    counts = _finished(spark, root).groupBy("fyear", "procode3").agg(
        F.count(F.lit(1)).alias("fce"),
        F.sum("fae").cast("bigint").alias("fae"),
        *_admission_group_counts("fae_"),
    )
    return order_report(counts, ["procode3", "fyear"])


def attendance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Emergency attendances per year and provider."""
    counts = tables.read_emergency(spark, root).groupBy("fyear", "procode3").agg(
        F.count(F.lit(1)).alias("count")
    )
    return order_report(counts, ["fyear", "procode3"])


def outpatient_did_not_attend_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of appointments not attended, per year, provider and treatment specialty.

    Missed appointments are those the patient did not attend (3) or came too
    late for (7); cancelled and unknown ones do not count at all.
    """
    missed = F.col("attended").isin("3", "7")
    return (
        tables.read_outpatient(spark, root)
        .where(missed | F.col("attended").isin("5", "6"))
        .groupBy("fyear", "procode3", "tretspef")
        .agg(F.count(F.lit(1)).alias("appointments"), F.count_if(missed).alias("not_attended"))
        .withColumn("rate", F.col("not_attended") / F.col("appointments"))
    )


def age_band(age="admiage") -> F.Column:
    """Five-year band from 0 to 85, 90 for 90 and above, null for null or negative ages."""
    a = F.col(age)
    return (
        F.when((a >= 0) & (a < AGE_BAND_TOP), (F.floor(a / AGE_BAND_WIDTH) * AGE_BAND_WIDTH).cast("int"))
        .when(a >= AGE_BAND_TOP, F.lit(AGE_BAND_TOP))
    )


def age_sex_profile(spark: SparkSession, root: str) -> DataFrame:
    """Finished episodes by year, sex and five-year age band."""
    return (
        _finished(spark, root)
        .select("fyear", "sex", age_band().alias("age_band"))
        .groupBy("fyear", "sex", "age_band")
        .agg(F.count(F.lit(1)).alias("episodes"))
    )


def specialty_activity(spark: SparkSession, root: str) -> DataFrame:
    """Finished episodes, admissions and spell ends per year, provider and treatment specialty.

    Spell ends come from the one-row-per-spell aggregate (the last episode
    carries its own specialty and finished status), so the per-row flag is
    never joined back to the episodes.
    """
    keys = ["fyear", "procode3", "tretspef"]
    inpatient = tables.read_inpatient(spark, root)
    counts = inpatient.where(is_finished_episode()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(F.col("fae") == 1).alias("admissions"),
    )
    ends = (
        spell_ops.last_episodes(inpatient, ["tretspef", "fce", "epistat", "classpat"])
        .where(is_finished_episode())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("spell_ends"))
    )
    joined = counts.alias("c").join(
        ends.alias("e"),
        [F.col(f"c.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys],
        "left",
    )
    return joined.select(
        *[F.col(f"c.{k}").alias(k) for k in keys], "episodes", "admissions",
        F.coalesce(F.col("spell_ends"), F.lit(0)).cast("bigint").alias("spell_ends"),
    )


def top_primary_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent cleaned primary diagnoses of finished episodes per year and provider.

    Codes are counted first; the ranking window then sees one row per
    distinct code, and Spark limits each window group to ten rows.
    """
    counts = (
        _finished(spark, root)
        .select("fyear", "procode3", clean_code("diag_01").alias("diagnosis"))
        .where(F.col("diagnosis").isNotNull())
        .groupBy("fyear", "procode3", "diagnosis")
        .agg(F.count(F.lit(1)).alias("episodes"))
    )
    ranking = Window.partitionBy("fyear", "procode3").orderBy(F.col("episodes").desc(), F.col("diagnosis").asc())
    ranked = counts.withColumn("rank", F.row_number().over(ranking))
    return ranked.where(F.col("rank") <= TOP_DIAGNOSES).select(
        "fyear", "procode3", F.col("rank").cast("int").alias("rank"), "diagnosis", "episodes"
    )


def classify_maternity(spark: SparkSession, root: str) -> DataFrame:
    """Each inpatient episode's derived maternity episode type."""
    return tables.read_inpatient(spark, root).select(
        "epikey", "fyear", maternity_episode_type().alias("maternity_episode_type")
    )


def maternity_episode_mix(spark: SparkSession, root: str) -> DataFrame:
    """Episodes per year, provider and derived maternity type (null types left out)."""
    return (
        tables.read_inpatient(spark, root)
        .select("fyear", "procode3", maternity_episode_type().alias("maternity_episode_type"))
        .where(F.col("maternity_episode_type").isNotNull())
        .groupBy("fyear", "procode3", "maternity_episode_type")
        .agg(F.count(F.lit(1)).alias("episodes"))
    )


def births_summary(spark: SparkSession, root: str) -> DataFrame:
    """Babies, weighed babies, low birth weights and multiple births per year and provider."""
    births = slots.inpatient_births(tables.read_inpatient(spark, root))
    return births.groupBy("fyear", "procode3").agg(
        F.count(F.lit(1)).alias("babies"),
        F.count("birweit").alias("weighed"),
        F.count_if(F.col("birweit") < LOW_BIRTH_WEIGHT_GRAMS).alias("low_weight"),
        F.count_if(F.col("birordr").isNotNull() & (F.col("birordr") != "1")).alias("multiple"),
    )


def outpatient_attendance_status(spark: SparkSession, root: str) -> DataFrame:
    """Appointments and first appointments per year, provider and attendance status."""
    return tables.read_outpatient(spark, root).groupBy("fyear", "procode3", "attended").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("firstatt") == "1").alias("first_appointments"),
    )


def ae_four_hour_performance(spark: SparkSession, root: str) -> DataFrame:
    """Share of timed emergency attendances that departed within four hours."""
    agg = tables.read_emergency(spark, root).groupBy("fyear", "procode3").agg(
        F.count(F.lit(1)).alias("attendances"),
        F.count("depdur").alias("timed"),
        F.count_if(F.col("depdur") <= FOUR_HOURS_MINUTES).alias("within_4h"),
    )
    share = F.when(F.col("timed") > 0, F.col("within_4h").cast("double") / F.col("timed"))
    return agg.withColumn("share_within_4h", share)


def monthly_activity_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset, provider and calendar month of the activity date."""
    frames = []
    for label, table in ACTIVITY:
        date = ACTIVITY_DATES[label]
        frames.append(
            tables.read_table(spark, root, table)
            .where(F.col(date).isNotNull())
            .select(F.lit(label).alias("dataset"), "procode3", F.trunc(date, "month").alias("month"))
        )
    return _union(frames).groupBy("dataset", "procode3", "month").agg(F.count(F.lit(1)).alias("rows"))


def _rows_per_provider_year(spark: SparkSession, root: str) -> DataFrame:
    frames = [
        tables.read_table(spark, root, table).select(F.lit(label).alias("dataset"), "procode3", "fyear")
        for label, table in ACTIVITY
    ]
    return _union(frames).groupBy("dataset", "procode3", "fyear").agg(F.count(F.lit(1)).alias("rows"))


def activity_growth_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's rows beside its previous financial year's, with the growth ratio.

    The previous year comes from a window over the provider's years with a
    range of exactly one year back (null when that year is missing), so the
    counts are computed once and not joined to themselves.
    """
    counts = _rows_per_provider_year(spark, root).withColumn("_year", start_year_of("fyear"))
    year_before = (
        Window.partitionBy("dataset", "procode3").orderBy("_year").rangeBetween(-1, -1)
    )
    return counts.select(
        "dataset", "procode3", "fyear", "rows",
        F.max("rows").over(year_before).alias("previous_rows"),
    ).withColumn("growth", F.col("rows").cast("double") / F.col("previous_rows") - 1)


def person_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each person's inpatient, outpatient and emergency rows and spells per year."""
    def rows(table, label, spell=None):
        df = tables.read_table(spark, root, table).where(F.col("person_id_deid").isNotNull())
        return df.select(
            "person_id_deid", "fyear", F.lit(label).alias("src"),
            (spell if spell is not None else F.lit(None).cast("string")).alias("spell"),
        )

    valid_spell = F.when(
        F.col("susspellid").isNotNull() & (F.col("susspellid") != NO_SPELL), F.col("susspellid")
    )
    events = _union([
        rows(tables.INPATIENT, "apc", valid_spell),
        rows(tables.OUTPATIENT, "opa"),
        rows(tables.EMERGENCY, "aae"),
    ])
    return events.groupBy("person_id_deid", "fyear").agg(
        F.count_if(F.col("src") == "apc").alias("inpatient_episodes"),
        F.count_if(F.col("src") == "opa").alias("outpatient_appointments"),
        F.count_if(F.col("src") == "aae").alias("emergency_attendances"),
        F.count_distinct("spell").alias("spells"),
    )


def frequent_emergency_attenders(spark: SparkSession, root: str) -> DataFrame:
    """People with five or more emergency attendances in a financial year."""
    df = tables.read_emergency(spark, root).where(F.col("person_id_deid").isNotNull())
    agg = df.groupBy("person_id_deid", "fyear").agg(
        F.count(F.lit(1)).alias("attendances"),
        F.count_distinct("procode3").alias("providers"),
        F.min("arrivaldate").alias("first_arrival"),
        F.max("arrivaldate").alias("last_arrival"),
    )
    return agg.where(F.col("attendances") >= FREQUENT_ATTENDANCES)


def ae_conversion_to_admission(spark: SparkSession, root: str) -> DataFrame:
    """Emergency attendances followed by an emergency admission that day or the next."""
    arrivals = tables.read_emergency(spark, root).where(
        F.col("person_id_deid").isNotNull() & F.col("arrivaldate").isNotNull()
    ).select("fyear", "procode3", "person_id_deid", "arrivaldate")
    admissions = tables.read_inpatient(spark, root).where(is_emergency_admission("admimeth")).select(
        "person_id_deid", "admidate"
    )
    flagged = linkage.arrivals_followed_by_admission(arrivals, admissions, days_after=1)
    return flagged.groupBy("fyear", "procode3").agg(
        F.count(F.lit(1)).alias("attendances"),
        F.count_if("admitted").alias("admitted"),
    )


def procedure_volume_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned inpatient procedures, the episodes carrying them and dated rows."""
    procedures = slots.inpatient_procedures(tables.read_inpatient(spark, root))
    return procedures.groupBy("fyear", "procode3", "procedure_code").agg(
        F.count(F.lit(1)).alias("procedures"),
        F.count_distinct("epikey").alias("episodes"),
        F.count("date").alias("dated"),
    )


def outpatient_procedure_volume(spark: SparkSession, root: str) -> DataFrame:
    """Valid outpatient procedures and the appointments carrying them."""
    procedures = slots.outpatient_procedures(tables.read_outpatient(spark, root))
    return procedures.groupBy("fyear", "procode3", "procedure_code").agg(
        F.count(F.lit(1)).alias("procedures"),
        F.count_distinct("attendkey").alias("appointments"),
    )


def emergency_investigation_mix(spark: SparkSession, root: str) -> DataFrame:
    """Emergency investigations and treatments per year, provider and code."""
    emergency = tables.read_emergency(spark, root)
    investigations = slots.emergency_investigations(emergency).select(
        F.lit("investigation").alias("kind"), "fyear", "procode3", F.col("investigation").alias("code"), "aekey"
    )
    treatments = slots.emergency_treatments(emergency).select(
        F.lit("treatment").alias("kind"), "fyear", "procode3", F.col("treatment").alias("code"), "aekey"
    )
    return investigations.unionByName(treatments).groupBy("kind", "fyear", "procode3", "code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("aekey").alias("attendances"),
    )


def diagnosis_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of three-character diagnosis categories seen together in at least five episodes.

    Each episode's distinct categories are gathered into one sorted set and
    the pairs are generated inside that array rather than by a self-join.
    Rows sharing a year and record key are copies of one episode, so a set
    holds at most twenty categories (one per diagnosis slot) and an episode
    at most 190 pairs, however many copies there are.
    """
    diagnoses = slots.inpatient_diagnoses(tables.read_inpatient(spark, root))
    categories = (
        diagnoses.where(F.length("diagnosis") >= 3)
        .select("fyear", "epikey", F.substring("diagnosis", 1, 3).alias("category"))
        .groupBy("fyear", "epikey")
        .agg(F.array_sort(F.collect_set("category")).alias("cats"))
    )
    n = F.size("cats")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice("cats", i + 1, F.greatest(n - i, F.lit(0))),
                lambda b: F.struct(F.element_at("cats", i).alias("code_a"), b.alias("code_b")),
            ),
        )
    )
    return (
        categories.where(n >= 2)
        .select("fyear", F.explode(pairs).alias("pair"))
        .groupBy("fyear", F.col("pair.code_a").alias("code_a"), F.col("pair.code_b").alias("code_b"))
        .agg(F.count(F.lit(1)).alias("episodes"))
        .where(F.col("episodes") >= PAIR_MIN_EPISODES)
    )


def distinct_patients_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct people per dataset and year.

    A mergeable sketch per group gives the estimate in one pass without
    shuffling person ids. It keeps up to ``2 ** SKETCH_BITS`` hashed ids, so
    smaller counts are exact and larger ones are off by about one percent.
    """
    events = _union([
        tables.read_table(spark, root, table).select(F.lit(label).alias("dataset"), "fyear", "person_id_deid")
        for label, table in ACTIVITY
    ])
    # The sketch skips empty text, so each id gets a fixed first character.
    people = F.theta_sketch_agg(F.concat(F.lit("p"), "person_id_deid"), SKETCH_BITS)
    return events.groupBy("dataset", "fyear").agg(
        F.count(F.lit(1)).alias("rows"), F.theta_sketch_estimate(people).cast("bigint").alias("patients")
    )
