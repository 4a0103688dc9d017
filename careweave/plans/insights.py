"""Analyses across years and people: publishable tables, drift, disease order and forecasts."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careweave.functions.classify import is_finished_episode
from careweave.operators import deprivation, slots
from careweave.plans import reports
from careweave.sources import tables

# Columns by which published activity may be broken down, in the order in which they are named.
BREAKDOWNS = ("procode3", "resgor", "sex", "age_band", "imd_quintile")
# Counts from 1 to this are withheld; others are rounded to the nearest multiple.
SMALL_NUMBER, ROUND_TO = 7, 5
# Ids with at most this many combinations of values are counted together with others like them.
FEW_PLACES = 50
# Record and person keys, whose values differ by nature.
IDENTIFIERS = ("epikey", "attendkey", "aekey", "susspellid", "person_id_deid")
# Weight of a month against the one after it, and months forecast.
MONTH_WEIGHT, HORIZON = 0.97, 12


def protected(count: str) -> F.Column:
    """A count that can be published: small numbers withheld, others rounded."""
    n = F.col(count)
    return F.when(~n.between(1, SMALL_NUMBER), (F.floor((n + ROUND_TO // 2) / ROUND_TO) * ROUND_TO).cast("bigint"))


def _subsets() -> list[tuple[str, ...]]:
    return [chosen for n in range(len(BREAKDOWNS) + 1) for chosen in combinations(BREAKDOWNS, n)]


def _cells(places: str, chosen: tuple[str, ...], types: dict[str, str]) -> F.Column:
    """The different cells that some combinations of values fall into when broken down by ``chosen`` only."""

    def cell(place: F.Column) -> F.Column:
        values = [(place[c] if c in chosen else F.lit(None).cast(types[c])).alias(c) for c in BREAKDOWNS]
        return F.struct(F.lit(",".join(chosen)).alias("split_by"), *values)

    return F.array_distinct(F.transform(places, cell))


def _distinct_ids(long: DataFrame) -> DataFrame:
    """Distinct ids of each kind and year in every cell of every subset of the breakdowns.

    Ids with the same few combinations of values are counted together before
    they are spread over the subsets, so what is spread follows the variety of
    the combinations. Only ids with many combinations are spread one by one.
    """
    kind = ["fyear", "is_episode"]
    types = dict(long.dtypes)
    ids = long.groupBy(*kind, "id").agg(F.sort_array(F.collect_set(F.struct(*BREAKDOWNS))).alias("places"))
    few = F.size("places") <= FEW_PLACES
    alike = ids.where(few).groupBy(*kind, "places").agg(F.count(F.lit(1)).alias("n"))
    cells = F.flatten(F.array(*[_cells("places", chosen, types) for chosen in _subsets()]))
    together = alike.select(*kind, "n", F.inline(cells)).groupBy(*kind, "split_by", *BREAKDOWNS).agg(F.sum("n").alias("n"))

    sets = [[F.col(c) for c in (*kind, *chosen)] for chosen in _subsets()]
    split_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in BREAKDOWNS])
    one_by_one = ids.where(~few).select(*kind, "id", F.inline("places")).groupingSets(sets, *kind, *BREAKDOWNS).agg(
        split_by.alias("split_by"), F.count_distinct("id").alias("n")
    )
    return together.unionByName(one_by_one)


def publishable_activity_tables(spark: SparkSession, root: str) -> DataFrame:
    """Finished episodes and people of each year by every subset of the breakdowns, small numbers protected."""
    banded = deprivation.attach_deprivation(tables.read_inpatient(spark, root), "admidate")
    finished = banded.where(is_finished_episode()).withColumn("age_band", reports.age_band())
    ids = F.array(
        F.struct(F.lit(True).alias("is_episode"), F.concat(F.lit("k"), F.coalesce("epikey", F.lit(""))).alias("id")),
        F.struct(F.lit(False).alias("is_episode"), F.col("person_id_deid").alias("id")),
    )
    long = finished.select("fyear", *BREAKDOWNS, F.inline(ids)).where(F.col("id").isNotNull())

    def total(kind: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(kind, F.col("n"))), F.lit(0))

    both = _distinct_ids(long).groupBy("fyear", "split_by", *BREAKDOWNS).agg(
        total(F.col("is_episode")).alias("episodes"), total(~F.col("is_episode")).alias("people")
    )
    return both.withColumns({"episodes": protected("episodes"), "people": protected("people")})


def value_drift(table: DataFrame, name: str) -> DataFrame:
    """How far the shares of each text column's values moved from each year to the next.

    Each value's count is sent to its own year and to the one after it, where
    both meet in an aggregate; no year is joined to another.
    """
    columns = [c for c, kind in table.dtypes if kind == "string" and c not in IDENTIFIERS]
    years = table.groupBy("fyear").agg(F.count(F.lit(1)).alias("total"))
    by_year = Window.orderBy("fyear")  # one row for each year
    years = years.select("fyear", "total", F.lead("fyear").over(by_year).alias("next"), F.lag("fyear").over(by_year).alias("previous"))
    counts = table.unpivot("fyear", columns, "column_name", "value").groupBy("fyear", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    share = F.col("n") / F.col("total")
    none = F.lit(0.0)
    places = F.array(
        F.struct(F.col("fyear").alias("year"), share.alias("now"), none.alias("before")),
        F.struct(F.col("next").alias("year"), none.alias("now"), share.alias("before")),
    )
    met = counts.join(F.broadcast(years), "fyear").select("column_name", "value", F.inline(places)).where("year is not null")
    values = met.groupBy("column_name", "year", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    change = F.abs(F.col("now") - F.col("before"))
    top = F.max(F.struct(change.alias("change"), "value"))
    drift = values.groupBy("column_name", F.col("year").alias("fyear")).agg(
        (F.sum(change) / 2).alias("shift"),
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("now") == 0).alias("lost_values"),
        top.alias("top"),
    )
    return drift.join(F.broadcast(years.where("previous is not null")), "fyear").select(
        F.lit(name).alias("table_name"), "column_name", "fyear", F.col("previous").alias("previous_fyear"),
        "shift", "new_values", "lost_values", F.col("top.value").alias("top_value"), F.col("top.change").alias("top_change"),
    )


def delivery_value_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns of all activity tables whose values changed from one financial year to the next."""
    names = (tables.INPATIENT, tables.OUTPATIENT, tables.EMERGENCY)
    return reduce(DataFrame.unionByName, [value_drift(tables.read_table(spark, root, name), name) for name in names])


def diagnosis_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of diagnosis categories: who had one before the other, how long between, and the lift.

    A person has at most one first date for each category of the
    classification, so their pairs are bounded however many episodes they have.
    """
    episodes = tables.read_inpatient(spark, root).where("person_id_deid is not null and epistart is not null")
    long = slots.unpivot_slots(
        episodes, ["person_id_deid", "epistart"], [("diagnosis", "diag_", "string")],
        slots.INPATIENT_DIAGNOSIS_SLOTS, None, required="diagnosis",
    ).withColumn("diagnosis", slots.clean_code("diagnosis"))
    firsts = (
        long.where(F.length("diagnosis") >= 3)
        .groupBy("person_id_deid", F.substring("diagnosis", 1, 3).alias("code"))
        .agg(F.min("epistart").alias("day"))
    )
    people = firsts.groupBy("person_id_deid").agg(F.collect_list(F.struct("code", "day")).alias("codes"))
    ordered = people.select("codes", F.inline("codes").alias("first_code", "first_day")).select(
        "first_code", "first_day", F.inline("codes").alias("later_code", "later_day")
    ).where("first_code != later_code")
    days = F.datediff("later_day", "first_day")
    pairs = ordered.groupBy("first_code", "later_code").agg(
        F.count_if(days > 0).alias("people"),
        F.avg(F.when(days > 0, days)).alias("mean_days"),
        F.count(F.lit(1)).alias("people_with_both"),
    ).where("people > 0")
    holders = firsts.groupBy("code").agg(F.count(F.lit(1)).cast("double").alias("n"))
    everyone = people.agg(F.count(F.lit(1))).scalar()
    first, later = (holders.select(F.col("code").alias(f"{side}_code"), F.col("n").alias(f"n_{side}")) for side in ("first", "later"))
    lift = F.col("people_with_both") * everyone / (F.col("n_first") * F.col("n_later"))
    return pairs.join(first, "first_code").join(later, "later_code").select(
        "first_code", "later_code", "people", "mean_days", "people_with_both", lift.alias("lift")
    )


def fit_months(counts: np.ndarray, last_month: int) -> np.ndarray:
    """Forecast of the months after a series that ends in calendar month ``last_month`` (0 to 11).

    Ridge regression on a level, a yearly trend and the calendar months, with
    older months weighing less; the level alone is not penalised.
    """
    def design(t: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(t)), t / 12, (t[:, None] + last_month) % 12 == np.arange(12)])

    t = np.arange(1 - len(counts), 1)
    rows, weight = design(t), MONTH_WEIGHT ** -t.astype(float)
    penalty = np.diag([0.0] + [1.0] * 13)
    found = np.linalg.solve(rows.T @ (rows * weight[:, None]) + penalty, rows.T @ (weight * counts))
    return np.maximum(design(np.arange(1, HORIZON + 1)) @ found, 0.0)


def _forecast_series(series: pd.DataFrame) -> pd.DataFrame:
    end = int(series["last"].iloc[0])
    counts = np.zeros(end - int(series["at"].min()) + 1)
    counts[series["at"].to_numpy() - int(series["at"].min())] = series["rows"]
    ahead = np.arange(1, HORIZON + 1)
    earlier = len(counts) - 1 + ahead - 12
    months = end + ahead
    return pd.DataFrame({
        "dataset": series["dataset"].iloc[0], "procode3": series["procode3"].iloc[0],
        "month": [pd.Timestamp(year=m // 12, month=m % 12 + 1, day=1).date() for m in months],
        "forecast": fit_months(counts, end % 12),
        "year_before": pd.array([int(counts[i]) if i >= 0 else None for i in earlier], dtype="Int64"),
    })


def monthly_activity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's activity in the twelve months after the latest financial year of each dataset.

    Spark counts the months; what a task fits is one provider's series of
    monthly counts, a few hundred numbers.
    """
    ends = reduce(DataFrame.unionByName, [
        tables.read_table(spark, root, table).agg(F.max("fyear").alias("fyear")).select(
            F.lit(label).alias("dataset"), ((F.floor(F.col("fyear") / 100) + 1) * 12 + 2).cast("int").alias("last")
        )
        for label, table in reports.ACTIVITY
    ])
    months = reports.monthly_activity_by_provider(spark, root).select(
        "dataset", "procode3", "rows", (F.year("month") * 12 + F.month("month") - 1).alias("at")
    )
    series = months.join(F.broadcast(ends), "dataset").where("at <= last")
    return series.groupBy("dataset", "procode3").applyInPandas(
        _forecast_series, "dataset string, procode3 string, month date, forecast double, year_before bigint"
    )
