"""Queries of the forecasting stage: scenario, sweep, recursive forecast, history and ward index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators import forecast
from wardcast.operators.additive import AdditiveModel
from wardcast.operators.features import ward_yearly_median_lags
from wardcast.plans.features import FEATURES_CTE_SQL
from wardcast.plans.inputs import Inputs
from wardcast.plans.model import stored_model
from wardcast.session import run_path, written
from wardcast.sources.tables import export_csv

SCENARIO_SEED = 42
BASE = presets.FORECAST_BASE_YEAR
LAST = presets.FORECAST_LAST_YEAR
# The stored model's last training year: that of the last backtest fold.
LAST_TRAINING_YEAR = presets.BACKTEST_FOLDS[-1][2]
SCREENED = ("city_planning", "floor_area_ratio", "layout", "structure", "station_group", "build_year_group", "renovation_group")
FORECAST_YEARS = list(range(BASE, LAST + 1))


@dataclass
class ForecastRun:
    model: AdditiveModel
    scenario: DataFrame
    forecasts: DataFrame
    history: DataFrame

    @property
    def predictions(self) -> DataFrame:
        """One row per property and year."""
        return forecast.yearly(self.forecasts)


def scenario_of(inp: Inputs) -> DataFrame:
    return forecast.future_scenario(inp.features, inp.milestones, SCENARIO_SEED)


def actual_history(inp: Inputs) -> DataFrame:
    """Actual ward medians from the first history year to the base year."""
    lags = ward_yearly_median_lags(inp.silver)
    return lags.where(F.col("transaction_year").between(presets.HISTORY_FIRST_YEAR, BASE)).select(
        "municipality", F.col("transaction_year").alias("year"), "median_price"
    )


def run_forecast(spark: SparkSession, base: str) -> ForecastRun:
    """The stored scenario and its recursive forecast by the stored model."""
    inp = Inputs(spark, base)
    model = stored_model(inp)
    scenario = inp.stored(lambda: [scenario_of(inp)], "scenario")[0]
    forecasts, hist = inp.stored(
        lambda: forecast.recursive_forecast(scenario, actual_history(inp), model, inp.milestones, BASE, LAST),
        "forecasts", "forecast_history",
    )
    return ForecastRun(model, scenario, forecasts, hist)


def freeze_covariates(spark: SparkSession, base: str) -> DataFrame:
    """Each ward's 2025 median of the ten time-varying covariates."""
    return forecast.freeze_covariates(Inputs(spark, base).features)


def future_scenario(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction moved to a drawn future period, covariates frozen, flags recomputed."""
    return scenario_of(Inputs(spark, base))


def scenario_flag_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Ward-by-year event flags of the scenario for 2025 to 2030.

    Flags depend only on the ward and the year, so every scenario row of a ward moved to
    a year carries the same flags and their median is that value; one row per ward
    therefore gives the same table without moving every row to every year.
    """
    inp = Inputs(spark, base)
    wards = inp.silver.select("municipality").distinct()
    grid = wards.select("municipality", F.explode(F.sequence(F.lit(BASE).cast("long"), F.lit(LAST).cast("long"))).alias("transaction_year"))
    flagged = forecast.event_step_flags(grid, inp.milestones)
    return flagged.select(
        "municipality", F.col("transaction_year").alias("year"),
        *[F.col(c).cast("double").alias(c) for c in presets.EVENT_FLAG_COLUMNS],
    )


def scenario_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Every scenario property scored in each year 2025 to 2030 with frozen lags."""
    inp = Inputs(spark, base)
    return forecast.scenario_sweep(scenario_of(inp), stored_model(inp), inp.milestones, FORECAST_YEARS)


def recursive_ward_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Scenario prices forecast year by year, each year's ward medians fed back as lags; the
    ward history is stored with them."""
    return run_forecast(spark, base).predictions


def forecast_history(spark: SparkSession, base: str) -> DataFrame:
    """Ward median unit price history, actual to 2025 and predicted after, that the forecast reads."""
    run = run_forecast(spark, base)
    return forecast.forecast_history_table(run.history, presets.HISTORY_FIRST_YEAR, BASE)


def prediction_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Share of properties predicted identically in 2025 and each later year, sweep and recursive."""
    run = run_forecast(spark, base)
    inp = Inputs(spark, base)
    sweep = forecast.sweep_by_property(run.scenario, run.model, inp.milestones, FORECAST_YEARS)
    later = FORECAST_YEARS[1:]
    return forecast.prediction_agreement(sweep, "sweep", BASE, later).unionByName(
        forecast.prediction_agreement(run.forecasts, "recursive", BASE, later)
    )


def predictions_wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per scenario property with its recursive predictions for 2025 to 2030."""
    return forecast.predictions_wide(run_forecast(spark, base).forecasts, FORECAST_YEARS)


def price_index_report(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Ward price index 2025 to 2030 with 2025 = 100, also written as one CSV."""
    report = forecast.price_index(run_forecast(spark, base).forecasts, BASE).persist()
    export_csv(report, out_path or run_path(spark, "price_index_report"))
    return report


def backtest_ward_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Ward medians of 2023 to 2025 forecast from data up to 2022, beside the actual ones."""
    inp = Inputs(spark, base)
    medians = written(ward_yearly_median_lags(inp.silver).select("municipality", F.col("transaction_year").alias("year"), "median_price"), "ward-medians")
    return forecast.forecast_known_years(inp.features, medians, stored_model(inp), inp.milestones, LAST_TRAINING_YEAR, BASE)


def explain_forecast_change(spark: SparkSession, base: str) -> DataFrame:
    """Why each property's forecast moves from 2025 to 2026, term by term."""
    run = run_forecast(spark, base)
    changes = forecast.explain_change(run.scenario, run.history, run.model, Inputs(spark, base).milestones, BASE, BASE + 1)
    columns = [f"{c}_{year}" for c in ("value", "contribution") for year in (BASE, BASE + 1)]
    return changes.select("id", "municipality", "term", *columns, "change")


def screen_property_conditions(spark: SparkSession, base: str) -> DataFrame:
    """The forecast 2030 index by zoning, floor-area ratio, layout, structure, walk, age and renovation, per ward and city."""
    run = run_forecast(spark, base)
    return forecast.screen_conditions(run.scenario, run.forecasts, SCREENED)


def rank_wards_by_index(spark: SparkSession, base: str) -> DataFrame:
    """Wards ordered by their forecast 2030 index, highest first."""
    idx = forecast.price_index(run_forecast(spark, base).forecasts, BASE).where(F.col("year") == LAST)
    return forecast.rank_by_value(idx, "municipality", "rate_of_increase")


# Reference SQL (DuckDB, tables registered as views under their names), used by the tests.

FREEZE_COVARIATES_SQL = FEATURES_CTE_SQL + "SELECT municipality, " + ", ".join(
    f"median({c}) AS {c}" for c in presets.FROZEN_COVARIATES
) + " FROM features WHERE transaction_year = 2025 AND municipality IS NOT NULL GROUP BY 1"
