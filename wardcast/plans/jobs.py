"""The two end-to-end jobs: trend analysis and modelling, each writing its tables and reports.

Both start from the input tables of one folder, keep the feature table as a written
table (so every later step reads it back instead of recomputing the joins), and write
their outputs under `out`, a folder on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators import additive, forecast, timeseries
from wardcast.operators.backtest import model_input
from wardcast.operators.cleaning import with_unit_price
from wardcast.plans import forecast as forecast_plan
from wardcast.plans.inputs import Inputs
from wardcast.plans.model import backtest_models, fit
from wardcast.plans.reports import segment_report
from wardcast.plans.trends import decomposed_from_silver
from wardcast.session import run_path, table_path
from wardcast.sources.tables import export_csv, scan_table, write_table


def keep_features(inp: Inputs, out: str) -> DataFrame:
    """Write the feature table and return it read back."""
    write_table(inp.features, out, "features")
    return scan_table(inp.spark, out, "features")


def trend_analysis(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Feature table, quarterly panel, decomposition, growth figures and the two dashboard reports."""
    inp = Inputs(spark, base)
    keep_features(inp, out)
    decomposed = decomposed_from_silver(inp.silver)
    write_table(decomposed, out, "decomposition")
    decomposed = scan_table(spark, out, "decomposition")
    write_table(timeseries.growth_from_base(decomposed), out, "growth_from_base")
    export_csv(segment_report(with_unit_price(inp.silver)), table_path(out, "segment_trend_report_csv"))
    comparison = timeseries.trend_comparison(decomposed)
    export_csv(comparison, table_path(out, "trend_comparison_report_csv"))
    export_csv(timeseries.event_dates(inp.milestones), table_path(out, "event_dates_csv"))
    return spark.read.option("header", True).schema("date date, price_per_sqm double, group string").csv(
        table_path(out, "trend_comparison_report_csv")
    )


def modelling(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Backtest, fit on fold 3, explain, scenario, recursive forecast and the ward index report."""
    inp = Inputs(spark, base)
    feats = keep_features(inp, out)
    inputs = model_input(feats)
    metrics, models = backtest_models(inputs)
    write_table(metrics, out, "backtest_metrics")
    model = models[3]
    terms = model.term_table(spark)
    write_table(terms, out, "model_terms")
    write_table(additive.explain_global(scan_table(spark, out, "model_terms")), out, "global_importance")
    scenario = forecast.future_scenario(feats, inp.milestones, forecast_plan.SCENARIO_SEED)
    write_table(scenario, out, "scenario")
    scenario = scan_table(spark, out, "scenario")
    forecasts, hist = forecast.recursive_forecast(
        scenario, forecast_plan.actual_history(inp), model, inp.milestones, forecast_plan.BASE, forecast_plan.LAST
    )
    write_table(forecasts, out, "forecasts")
    forecasts = scan_table(spark, out, "forecasts")
    write_table(forecast.yearly(forecasts), out, "recursive_forecast")
    write_table(hist, out, "forecast_history")
    report = forecast.price_index(forecasts, forecast_plan.BASE)
    export_csv(report, table_path(out, "price_index_report_csv"))
    return spark.read.option("header", True).schema("municipality string, rate_of_increase double, year long").csv(
        table_path(out, "price_index_report_csv")
    )


def modelling_with_refit(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Backtest, refit on all years up to the base year, and the ward index of both models.

    The backtest's last model has not seen the last three years; the refitted one has. Each drives
    its own forecast over the same properties. Metrics, the refitted terms and the index report are
    written under `out`.
    """
    inp = Inputs(spark, base)
    inputs = model_input(keep_features(inp, out))
    write_table(backtest_models(inputs)[0], out, "backtest_metrics")
    refit = fit(inputs.where(F.col("transaction_year") <= forecast_plan.BASE))
    write_table(refit.term_table(spark), out, "refitted_model_terms")
    run = forecast_plan.run_forecast(spark, base)
    again, _ = forecast.recursive_forecast(
        run.scenario, forecast_plan.actual_history(inp), refit, inp.milestones, forecast_plan.BASE, forecast_plan.LAST
    )
    parts = []
    for name, forecasts, model in (("fold3", run.forecasts, run.model), ("refit", again, refit)):
        index = forecast.price_index(forecasts, forecast_plan.BASE)
        parts.append(index.select(F.lit(name).alias("model"), "municipality", "year", "rate_of_increase", F.lit(model.n_rows).cast("long").alias("n_train")))
    write_table(parts[0].unionByName(parts[1]), out, "price_index_of_both_models")
    both = scan_table(spark, out, "price_index_of_both_models")
    export_csv(both.where(F.col("model") == "refit").drop("model"), table_path(out, "refitted_price_index_csv"))
    return both


def trend_analysis_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole analysis job; returns the trend comparison report."""
    return trend_analysis(spark, base, run_path(spark, "trend_analysis_job"))


def forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole modelling job; returns the ward index report."""
    return modelling(spark, base, run_path(spark, "forecast_job"))


def forecast_job_with_refit(spark: SparkSession, base: str) -> DataFrame:
    """The modelling job with a final refit; returns the ward index of both models."""
    return modelling_with_refit(spark, base, run_path(spark, "forecast_job_with_refit"))
