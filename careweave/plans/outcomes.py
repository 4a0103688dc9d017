"""Jobs about beds, deaths and readmissions that compare providers or rate risks."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careweave.functions.classify import admission_group, is_emergency_admission
from careweave.operators import linkage, spells
from careweave.plans.comorbidity import episode_comorbidity_scores
from careweave.plans.reports import age_band
from careweave.plans.spells import READMISSION_DAYS
from careweave.session import join_by_shuffle, materialize
from careweave.sources import tables

DIED = "4"
HIGH_COMORBIDITY = 5
PRIOR_DAYS = 365
# The penalty on the squared weights is half of this.
PENALTY = 0.001


def _charlson(spark: SparkSession, root: str) -> DataFrame:
    scores = episode_comorbidity_scores(spark, root)
    return scores.where("type = 'charlson' and score_type = 'charlson'").select("fyear", "procode3", "epikey", "score")


def nightly_bed_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Beds in use at each provider on every night, and those of emergency admissions.

    Arrivals and departures are counted by provider and day, and their running
    total is spread over the nights up to the next change. So no episode is
    expanded into its nights.
    """
    episodes = (
        tables.read_inpatient(spark, root).groupBy("epikey", "fyear")
        .agg(F.min(F.struct("procode3", "epistart", "epiend", "admimeth")).alias("e")).select("e.*").where("epiend > epistart")
    )
    moves = F.array(
        F.struct(F.col("epistart").alias("night"), F.lit(1).alias("beds")), F.struct(F.col("epiend").alias("night"), F.lit(-1).alias("beds"))
    )
    changes = (
        episodes.select("procode3", is_emergency_admission().cast("int").alias("urgent"), F.inline(moves))
        .groupBy("procode3", "night").agg(F.sum("beds").alias("beds"), F.sum(F.col("beds") * F.col("urgent")).alias("urgent"))
    )
    by_night = Window.partitionBy("procode3").orderBy("night")
    held = changes.select(
        "procode3", "night", F.lead("night").over(by_night).alias("until"),
        F.sum("beds").over(by_night).alias("occupied"), F.sum("urgent").over(by_night).alias("emergency"),
    ).where("occupied > 0")
    nights = F.explode(F.sequence("night", F.date_sub("until", 1)))
    return held.select("procode3", nights.alias("night"), "occupied", "emergency")


def standardised_mortality_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Deaths in hospital by year and provider beside those expected of such patients.

    Stays of one year, admission group, sex, age band and comorbidity level
    form a stratum, and its share of deaths over all providers is what each of
    its stays is expected to add.
    """
    stays = spells.last_episodes(tables.read_inpatient(spark, root), ["admimeth", "sex", "admiage", "dismeth"])
    level = F.when(F.col("score") > HIGH_COMORBIDITY, "high").when(F.col("score") > 0, "low").otherwise("none")
    counts = (
        join_by_shuffle(stays, _charlson(spark, root), ["fyear", "procode3", "epikey"], "left")
        .groupBy("fyear", "procode3", admission_group().alias("admission"), "sex", age_band().alias("age_band"), level.alias("level"))
        .agg(F.count(F.lit(1)).alias("stays"), F.count_if(F.col("dismeth") == DIED).alias("deaths"))
    )
    stratum = Window.partitionBy("fyear", "admission", "sex", "age_band", "level")
    expected = F.col("stays") * F.sum("deaths").over(stratum) / F.sum("stays").over(stratum)
    totals = counts.withColumn("expected", expected).groupBy("fyear", "procode3").agg(
        F.sum("stays").alias("stays"), F.sum("deaths").alias("deaths"), F.sum("expected").alias("expected")
    )
    return totals.withColumn("ratio", F.when(F.col("expected") > 0, F.col("deaths") / F.col("expected")))


def _prior_emergencies(stays: DataFrame) -> DataFrame:
    """Emergency stays that began up to a year before each of a person's admission days."""
    days = stays.where(F.col("person_id_deid").isNotNull()).groupBy("person_id_deid", "admidate").agg(
        F.count_if(is_emergency_admission()).alias("n")
    )
    year = Window.partitionBy("person_id_deid").orderBy(linkage.day_number("admidate")).rangeBetween(-PRIOR_DAYS, -1)
    return days.select("person_id_deid", "admidate", F.coalesce(F.sum("n").over(year), F.lit(0)).alias("prior_emergencies"))


def emergency_readmission_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk of an emergency readmission within 30 days of each discharge.

    A logistic regression on age, sex, admission type, emergencies of the year
    before and comorbidity, fitted on all discharges.
    """
    carried = ["person_id_deid", "admidate", "disdate", "admimeth", "admiage", "sex"]
    stays = materialize(spells.last_episodes(tables.read_inpatient(spark, root), carried))
    index = stays.where(F.col("person_id_deid").isNotNull())
    later = stays.where(is_emergency_admission()).select("susspellid", "person_id_deid", "admidate")
    features = {
        "age": F.coalesce(F.col("admiage") / 100, F.lit(0.0)),
        "male": F.coalesce((F.col("sex") == "1").cast("double"), F.lit(0.0)),
        "urgent": is_emergency_admission().cast("double"),
        "prior": F.log1p("prior_emergencies"),
        "comorbidity": F.coalesce(F.col("score") / 10, F.lit(0.0)),
    }
    flagged = linkage.readmitted_within(index, later, READMISSION_DAYS)
    with_prior = join_by_shuffle(flagged, _prior_emergencies(stays), ["person_id_deid", "admidate"])
    known = materialize(
        join_by_shuffle(with_prior, _charlson(spark, root), ["fyear", "procode3", "epikey"], "left")
        .select("susspellid", "readmitted", "prior_emergencies", F.col("readmitted").cast("double").alias("label"),
                *[value.alias(name) for name, value in features.items()])
    )
    if known.isEmpty():
        return known.select("susspellid", "readmitted", "prior_emergencies", F.lit(None).cast("double").alias("risk"))
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(known)
    model = LogisticRegression(regParam=PENALTY, standardization=False, tol=1e-10, maxIter=200).fit(rows)
    return model.transform(rows).select(
        "susspellid", "readmitted", "prior_emergencies", vector_to_array("probability")[1].alias("risk")
    )
