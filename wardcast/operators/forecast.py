"""Future scenarios, year sweeps, the recursive ward forecast and the ward price index.

The scenario table has one row per historical transaction. What changes from year to year (the
year, the event flags, the lags) depends on the ward alone, so each forecast year scores one row
per ward and takes one grouped median over the transactions. The ward tables are tiny (wards ×
years) and written after every year, so neither the plan nor the lineage grows with the horizon.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators.additive import INTERCEPT, AdditiveModel, explain_local, score
from wardcast.operators.reports import segment_labels
from wardcast.operators.side_tables import event_step_flags
from wardcast.operators.stats import (
    DEFAULT_BROADCAST_ROWS,
    broadcast_checked,
    global_position,
    grouped_median,
)
from wardcast.session import run_path, table_path, written

HISTORY_SCHEMA = "municipality string, median_price double, year long"

SCENARIO_COLUMNS = tuple(c for c in presets.FEATURE_COLUMNS if c not in ("transaction_price", "price_per_sqm"))


def freeze_covariates(features: DataFrame, base_year: int = presets.FORECAST_BASE_YEAR, columns=presets.FROZEN_COVARIATES) -> DataFrame:
    """Each ward's base-year median of the time-varying covariates."""
    rows = features.where((F.col("transaction_year") == base_year) & F.col("municipality").isNotNull())
    return grouped_median(rows, ["municipality"], {c: c for c in columns}).select("municipality", *columns)


def draw_period(seed: int, years: tuple[int, int] = presets.SCENARIO_YEARS):
    """(year, quarter) drawn from a hash of `id` and `seed`: the same for a row however the data is partitioned."""
    first, last = years
    h_year = F.xxhash64(F.col("id"), F.lit(seed))
    h_quarter = F.xxhash64(F.col("id"), F.lit(seed + 1))
    year = (F.lit(first) + F.pmod(h_year, F.lit(last - first + 1))).cast("long")
    quarter = (F.lit(1) + F.pmod(h_quarter, F.lit(4))).cast("long")
    return year, quarter


def future_scenario(
    features: DataFrame,
    milestones: DataFrame,
    seed: int = 42,
    base_year: int = presets.FORECAST_BASE_YEAR,
    years: tuple[int, int] = presets.SCENARIO_YEARS,
) -> DataFrame:
    """Every historical row moved to a drawn future period, covariates frozen at the base year, flags recomputed."""
    frozen = broadcast_checked(freeze_covariates(features, base_year))
    year, quarter = draw_period(seed, years)
    moved = features.drop("transaction_price", "price_per_sqm", *presets.FROZEN_COVARIATES).withColumns(
        {"transaction_year": year, "transaction_quarter": quarter}
    )
    moved = moved.join(frozen, "municipality", "left")
    return event_step_flags(moved, milestones).select(*SCENARIO_COLUMNS)


def at_year(rows: DataFrame, year: int, milestones: DataFrame) -> DataFrame:
    """Rows moved to `year` with their event flags recomputed for it."""
    return event_step_flags(rows.withColumn("transaction_year", F.lit(year).cast("long")), milestones)


YEAR_TERMS = ("transaction_year",) + presets.EVENT_FLAG_COLUMNS
LAG_TERMS = presets.LAG_COLUMNS


def ward_hint(wards: DataFrame, per_ward: int = 1, max_rows: int = DEFAULT_BROADCAST_ROWS):
    """A broadcast hint for tables with at most `per_ward` rows per ward, when the wards are few."""
    if wards.count() * per_ward <= max_rows:
        return F.broadcast
    return lambda df: df


def _static_scores(scenario: DataFrame, model: AdditiveModel, moving: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The part of every row's prediction that does not change from year to year."""
    static, _ = model.split(moving)
    return score(scenario, static, keep=list(keep), alias="_static")


def _ward_year_scores(wards: DataFrame, model: AdditiveModel, moving: Sequence[str]) -> DataFrame:
    """The moving part of the prediction for each row of a small (ward, year, ...) table."""
    _, part = model.split(moving)
    return score(wards, part, keep=list(wards.columns), alias="_moving")


def scenario_sweep(scenario: DataFrame, model: AdditiveModel, milestones: DataFrame, years: Sequence[int]) -> DataFrame:
    """Score every scenario row in each year with frozen lags and refreshed flags: one row per property and year."""
    return yearly(sweep_by_property(scenario, model, milestones, years))


def sweep_by_property(scenario: DataFrame, model: AdditiveModel, milestones: DataFrame, years: Sequence[int]) -> DataFrame:
    """The sweep with one row per scenario row: id, municipality and `forecasts`, an array with every year's prediction.

    Only the year and the event flags change between years, and both depend on the ward
    alone, so the model's sum splits into a per-row part scored once and a per-ward,
    per-year part scored on a table of wards × years.
    """
    static = _static_scores(scenario, model, YEAR_TERMS, ["id", "municipality"])
    wards = scenario.select("municipality").distinct().coalesce(1).persist()
    small = ward_hint(wards, len(years))
    grid = wards.select("municipality", F.explode(F.array(*[F.lit(y).cast("long") for y in years])).alias("transaction_year"))
    moving = _ward_year_scores(event_step_flags(grid, milestones), model, YEAR_TERMS)
    by_year = F.sort_array(F.collect_list(F.struct(F.col("transaction_year").alias("year"), "_moving")))
    by_ward = moving.groupBy(F.col("municipality").alias("_w")).agg(by_year.alias("_years"))
    joined = static.join(small(by_ward), static["municipality"].eqNullSafe(F.col("_w")))
    forecasts = F.transform("_years", lambda y: F.struct(y["year"].alias("year"), (F.col("_static") + y["_moving"]).alias("prediction")))
    return joined.select("id", "municipality", forecasts.alias("forecasts"))


def recursive_forecast(
    scenario: DataFrame,
    history: DataFrame,
    model: AdditiveModel,
    milestones: DataFrame,
    first_year: int = presets.FORECAST_BASE_YEAR,
    last_year: int = presets.FORECAST_LAST_YEAR,
    n_lags: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """(forecasts, ward history).

    The forecasts have one row per scenario row: id, municipality, and `forecasts`, an array with
    the year, the prediction and the lags used of every year. `yearly` gives a row per year.

    `history` is `(municipality, year, median_price)` of actual medians. Each year reads
    its lags from the history; from the year after `first_year` on, the ward median of
    prediction / area is added to the history. The first year's prediction is only a base.
    """
    lag_cols = [f"median_price_{k}year_ago" for k in range(1, n_lags + 1)]
    moving_terms = YEAR_TERMS + tuple(lag_cols)
    static = _static_scores(scenario, model, moving_terms, ["id", "municipality", "area_sqm"])
    static = written(static, "static-scores")
    wards = written(static.select("municipality").distinct().coalesce(1), "wards")
    # Ward-level tables have at most one row per ward (the history's wards come from the
    # same transactions), so one count bounds every yearly side table.
    small = ward_hint(wards)
    # Each year adds a partition to the history and to the ward scores on shared storage;
    # every read starts a fresh lineage.
    spark = scenario.sparkSession
    out = run_path(spark, "forecast")
    hist_path, scores_path = table_path(out, "history"), table_path(out, "ward_scores")
    history.select("municipality", F.col("median_price").cast("double"), F.col("year").cast("long")).write.partitionBy("year").parquet(hist_path)
    hist = spark.read.schema(HISTORY_SCHEMA).parquet(hist_path)
    for year in range(first_year, last_year + 1):
        ward_rows = at_year(wards, year, milestones)
        ward_rows = ward_rows.join(small(lags_for_year(hist, year, n_lags)), "municipality", "left")
        moving = _ward_year_scores(ward_rows, model, moving_terms).select(F.col("municipality").alias("_w"), "_moving", *lag_cols)
        year_path = f"{scores_path}/year={year}"
        moving.write.parquet(year_path)
        if year > first_year:
            moving = spark.read.schema(moving.schema).parquet(year_path).select("_w", "_moving")
            scored = static.where(F.col("municipality").isNotNull()).join(small(moving), F.col("municipality") == F.col("_w"))
            unit = F.when(F.col("area_sqm") != 0, (F.col("_static") + F.col("_moving")) / F.col("area_sqm"))
            new = grouped_median(scored.select("municipality", unit.alias("_u")), ["municipality"], {"median_price": "_u"}, stored=True)
            new.select("municipality", F.col("median_price").cast("double")).write.mode("overwrite").parquet(f"{hist_path}/year={year}")
            hist = spark.read.schema(HISTORY_SCHEMA).parquet(hist_path)
    scores = spark.read.schema(f"_w string, _moving double, {', '.join(f'{c} double' for c in lag_cols)}, year long").parquet(scores_path)
    by_ward = scores.groupBy("_w").agg(F.sort_array(F.collect_list(F.struct("year", "_moving", *lag_cols))).alias("_years"))
    forecasts = F.transform(
        "_years", lambda y: F.struct(y["year"].alias("year"), (F.col("_static") + y["_moving"]).alias("prediction"), *(y[c].alias(c) for c in lag_cols))
    )
    joined = static.join(small(by_ward), F.col("municipality").eqNullSafe(F.col("_w")))
    return joined.select("id", "municipality", forecasts.alias("forecasts")), hist


def forecast_known_years(
    features: DataFrame, medians: DataFrame, model: AdditiveModel, milestones: DataFrame, last_known: int, last_year: int
) -> DataFrame:
    """Forecast ward medians after `last_known` from what was known then, beside the actual ones.

    `medians` is `(municipality, year, median_price)`. Every property of the known years is moved
    through the years after them; guests and residents stay at the ward's medians of the last known
    year, and later medians are only compared with. `carried_median` is the forecast that nothing
    changes. An error is a share of the actual median, NULL without one. The model must have
    been trained on known years alone.
    """
    fixed = [c for c in presets.FROZEN_COVARIATES if c not in LAG_TERMS]
    known = features.where(F.col("transaction_year") <= last_known)
    frozen = broadcast_checked(freeze_covariates(known, last_known, fixed))
    properties = known.drop(*fixed).join(frozen, "municipality", "left")
    _, history = recursive_forecast(properties, medians.where(F.col("year") <= last_known), model, milestones, last_known, last_year)

    def of(table: DataFrame, name: str, year: Column = F.col("year")) -> DataFrame:
        return table.select("municipality", year.alias("year"), F.col("median_price").alias(name))

    years = F.explode(F.sequence(F.lit(last_known + 1).cast("long"), F.lit(last_year).cast("long"))).alias("year")
    wards = known.where(F.col("municipality").isNotNull()).select("municipality").distinct().select("municipality", years)
    carried = medians.where(F.col("year") == last_known).select("municipality", F.col("median_price").alias("carried_median"))
    both = wards.join(of(history, "predicted_median"), ["municipality", "year"], "left").join(of(medians, "actual_median"), ["municipality", "year"], "left").join(carried, "municipality", "left")
    actual = F.col("actual_median")
    errors = [F.when(actual != 0, F.abs(F.col(f"{name}_median") - actual) / actual).alias(f"{name}_error") for name in ("predicted", "carried")]
    return both.select("municipality", "year", "predicted_median", "actual_median", "carried_median", *errors)


def explain_change(scenario: DataFrame, history: DataFrame, model: AdditiveModel, milestones: DataFrame, before: int, after: int) -> DataFrame:
    """Why each property's forecast differs between two years: every term's value and contribution in both.

    Only the year, the event flags and the lags differ, and they depend on the ward. So the other
    terms are explained once per property, and these once per ward and year.
    """
    fixed, moving = model.split(YEAR_TERMS + LAG_TERMS)
    keyed = scenario.withColumn("_key", F.struct("id", "municipality"))
    same = explain_local(keyed, fixed, "_key").select("_key.*", "term", *(F.col(c).alias(f"{c}_{year}") for c in ("value", "contribution") for year in (before, after)))
    wards = written(scenario.select("municipality").distinct(), "wards")

    def explained(year: int) -> DataFrame:
        rows = at_year(wards, year, milestones).join(lags_for_year(history, year), "municipality", "left")
        terms = explain_local(rows, moving, "municipality").where(F.col("term") != INTERCEPT)
        return terms.select(F.col("municipality").alias(f"_ward_{year}"), F.col("term").alias(f"_term_{year}"), F.col("value").alias(f"value_{year}"), F.col("contribution").alias(f"contribution_{year}"))

    one, other = explained(before), explained(after)
    by_ward = one.join(other, F.col(f"_ward_{before}").eqNullSafe(F.col(f"_ward_{after}")) & (F.col(f"_term_{before}") == F.col(f"_term_{after}")))
    by_ward = broadcast_checked(written(by_ward.drop(f"_ward_{after}", f"_term_{after}"), "ward-changes"))
    moved = scenario.select("id", "municipality").join(by_ward, F.col("municipality").eqNullSafe(F.col(f"_ward_{before}"))).withColumnRenamed(f"_term_{before}", "term")
    change = F.col(f"contribution_{after}") - F.col(f"contribution_{before}")
    return same.unionByName(moved.drop(f"_ward_{before}")).withColumn("change", change)


def yearly(forecasts: DataFrame) -> DataFrame:
    """One row per scenario row and year: id, municipality, year, prediction and the lags used."""
    return forecasts.select("id", "municipality", F.inline("forecasts"))


def _prediction_in(year: int) -> Column:
    return F.get(F.filter("forecasts", lambda f: f["year"] == year), F.lit(0))["prediction"]


def lags_for_year(history: DataFrame, year: int, n_lags: int = 5) -> DataFrame:
    """One row per ward of the history: its values in calendar years `year - 1` … `year - n_lags`."""
    recent = history.where((F.col("year") >= year - n_lags) & (F.col("year") < year))
    return recent.groupBy("municipality").agg(
        *[F.max(F.when(F.col("year") == year - k, F.col("median_price"))).alias(f"median_price_{k}year_ago") for k in range(1, n_lags + 1)]
    )


def prediction_agreement(forecasts: DataFrame, source: str, base_year: int, years: Sequence[int]) -> DataFrame:
    """Per later year: properties predicted in both years, and the share of them predicted identically.

    All years of a property are in one row of `forecasts`, so nothing is joined or shuffled by id. Ids
    must be unique; a property then has one ward in all years, which `ward_consistent` states.
    """
    pairs = forecasts.select(_prediction_in(base_year).alias("_base"), F.inline("forecasts"))
    both = pairs.where(F.col("year").isin(*years) & F.col("_base").isNotNull() & F.col("prediction").isNotNull())
    same = F.avg((F.col("prediction") == F.col("_base")).cast("double")).alias("share_identical")
    agreement = both.groupBy(F.col("year").cast("long").alias("year")).agg(F.count(F.lit(1)).alias("n_ids"), same)
    return agreement.select(F.lit(source).alias("source"), "year", "n_ids", "share_identical", F.lit(True).alias("ward_consistent"))


def predictions_wide(forecasts: DataFrame, years: Sequence[int]) -> DataFrame:
    """One row per id with one prediction column per year."""
    return forecasts.select("id", "municipality", *[_prediction_in(y).alias(f"pred_{y}") for y in years])


def price_index(forecasts: DataFrame, base_year: int = presets.FORECAST_BASE_YEAR) -> DataFrame:
    """Ward median over properties of (p_y - p_base) / p_base * 100 + 100, per year."""
    rows = forecasts.select("municipality", _prediction_in(base_year).alias("_base"), F.inline("forecasts"))
    growth = (F.col("prediction") - F.col("_base")) / F.col("_base") * 100 + 100
    indexed = rows.select("municipality", "year", F.when(F.col("_base") != 0, growth).alias("_index"))
    out = grouped_median(indexed, ["municipality", "year"], {"rate_of_increase": "_index"}, stored=True)
    return out.select("municipality", "rate_of_increase", F.col("year").cast("long"))


def screen_conditions(
    scenario: DataFrame,
    forecasts: DataFrame,
    attributes: Sequence[str],
    year: int = presets.FORECAST_LAST_YEAR,
    base_year: int = presets.FORECAST_BASE_YEAR,
    city_label: str = presets.CITY_LABEL,
) -> DataFrame:
    """Median forecast index of the properties with each value of each attribute, per ward and in the whole city.

    `lift` is how far it lies above the median of all properties there. A property without a value
    drops out of that attribute only. All groups come from one pass over the properties, and the
    city's groups, which hold every row, are no larger task than a ward's (see `grouped_median`).
    """
    base = _prediction_in(base_year)
    index = forecasts.select("id", F.when(base != 0, (_prediction_in(year) - base) / base * 100 + 100).alias("_index"))
    rows = segment_labels(scenario).select("id", "municipality", *attributes).join(index, "id")
    pairs = [F.struct(F.lit(a).alias("attribute_type"), F.col(a).cast("string").alias("attribute_value")) for a in attributes]
    everything = F.struct(F.lit(None).cast("string").alias("attribute_type"), F.lit("").alias("attribute_value"))
    rows = written(rows.select("municipality", "_index", *attributes), "property-conditions")
    long = rows.select(F.explode(F.array("municipality", F.lit(city_label))).alias("municipality"), "_index", F.array(everything, *pairs).alias("_pairs"))
    long = long.select("municipality", "_index", F.inline("_pairs")).where(F.col("attribute_value").isNotNull())
    name = f"index_{year}"
    medians = written(grouped_median(long, ["municipality", "attribute_type", "attribute_value"], {name: "_index"}, count_alias="n_properties", stored=True), "condition-medians")
    whole = medians.where(F.col("attribute_type").isNull()).select("municipality", F.col(name).alias("_all"))
    return medians.where(F.col("attribute_type").isNotNull()).join(whole, "municipality").select(
        "municipality", "attribute_type", "attribute_value", "n_properties", name, (F.col(name) - F.col("_all")).alias("lift")
    )


def rank_by_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """Gap-free position by descending value, ties by code points of the key (one row per key)."""
    rows = df.where(F.col(value).isNotNull()).select(key, value)
    return global_position(rows, [F.desc(value), F.col(key).cast("binary").asc()]).select(key, value, "position")


def forecast_history_table(hist: DataFrame, first_year: int, base_year: int) -> DataFrame:
    """The history labelled actual (up to the base year) or predicted (after it)."""
    return hist.where(F.col("year") >= first_year).select(
        "municipality",
        F.col("year").cast("long"),
        F.col("median_price").alias("median_price_per_sqm"),
        F.when(F.col("year") <= base_year, F.lit("actual")).otherwise(F.lit("predicted")).alias("source"),
    )
