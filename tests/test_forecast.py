"""Laws of the scenario, sweep, recursive forecast and ward index on the small tables."""

import os

import pytest
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators import forecast
from wardcast.plans import forecast as plans
from wardcast.plans import jobs
from wardcast.plans.inputs import TABLES, Inputs


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return plans.run_forecast(spark, os.path.join(data_dir, "sf0.001"))


def test_scenario_draws_future_periods_and_freezes_covariates(spark, data_dir, run):
    s = run.scenario
    years = {r[0] for r in s.select("transaction_year").distinct().collect()}
    quarters = {r[0] for r in s.select("transaction_quarter").distinct().collect()}
    assert years <= set(range(2026, 2031)) and quarters <= {1, 2, 3, 4}
    assert s.columns == list(forecast.SCENARIO_COLUMNS)
    feats = Inputs(spark, os.path.join(data_dir, "sf0.001")).features
    assert s.count() == feats.count()
    again = plans.scenario_of(Inputs(spark, os.path.join(data_dir, "sf0.001"))).repartition(5)
    a = s.select("id", "transaction_year", "transaction_quarter")
    b = again.select("id", "transaction_year", "transaction_quarter")
    assert a.exceptAll(b).count() == 0


def test_later_prices_do_not_reach_the_forecast_of_known_years(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    for name in TABLES:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "deals":  # other prices after 2022, made up for the test
            later = F.col("transaction_period") >= "2023"
            table = table.withColumn("transaction_price", F.when(later, F.concat("transaction_price", F.lit("0"))).otherwise(F.col("transaction_price")))
        table.write.parquet(str(tmp_path / name))
    given, changed = (plans.backtest_ward_forecast(spark, base).toPandas().set_index(["municipality", "year"]).sort_index() for base in (folder, str(tmp_path)))
    assert len(given) and {y for _, y in given.index} == {2023, 2024, 2025}
    assert given["predicted_median"].equals(changed["predicted_median"]) and given["carried_median"].equals(changed["carried_median"])
    assert changed["actual_median"].dropna().to_numpy() == pytest.approx(10 * given["actual_median"].dropna().to_numpy())
    error = abs(given["predicted_median"] - given["actual_median"]) / given["actual_median"]
    assert given["predicted_error"].dropna().to_numpy() == pytest.approx(error.dropna().to_numpy())


def test_changes_of_all_terms_explain_the_change_of_the_forecast(spark, data_dir, run):
    changes = plans.explain_forecast_change(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    assert set(changes.groupby("id").size()) == {len(presets.MODEL_FEATURES) + 1}
    equal = changes["value_2025"].fillna("") == changes["value_2026"].fillna("")
    assert (changes.loc[equal, "change"] == 0).all() and equal.any() and not equal.all()
    wide = forecast.predictions_wide(run.forecasts, [2025, 2026]).toPandas().set_index("id").sort_index()
    sums = changes.groupby("id")[["contribution_2025", "contribution_2026"]].sum().sort_index()
    assert sums.to_numpy() == pytest.approx(wide[["pred_2025", "pred_2026"]].to_numpy())


def test_conditions_of_the_wards_add_up_to_the_city(spark, data_dir, run):
    found = plans.screen_property_conditions(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    city = found[found["municipality"] == presets.CITY_LABEL].set_index(["attribute_type", "attribute_value"])["n_properties"]
    wards = found[found["municipality"] != presets.CITY_LABEL].groupby(["attribute_type", "attribute_value"])["n_properties"].sum()
    assert wards.sort_index().equals(city.sort_index()) and set(found["attribute_type"]) == set(plans.SCREENED)
    # One ward and layout by hand, and the ward's median over all its properties.
    wide = forecast.predictions_wide(run.forecasts, [2025, 2030]).join(run.scenario.select("id", "layout"), "id").toPandas()
    wide["index"] = wide["pred_2030"] / wide["pred_2025"] * 100
    ward = wide[wide["municipality"] == presets.HOST_WARD]
    row = found[(found["municipality"] == presets.HOST_WARD) & (found["attribute_value"] == "３ＬＤＫ")].iloc[0]
    median = ward[ward["layout"] == "３ＬＤＫ"]["index"].median()
    assert row["index_2030"] == pytest.approx(median) and row["lift"] == pytest.approx(median - ward["index"].median())


def test_recursive_forecast_laws(spark, run):
    preds = run.predictions.persist()
    per_id = preds.groupBy("id").count()
    assert per_id.where(F.col("count") != 6).count() == 0
    hist = run.history
    for k in range(1, 6):
        joined = preds.alias("p").join(
            hist.alias("h"),
            (F.col("p.municipality") == F.col("h.municipality")) & (F.col("h.year") == F.col("p.year") - k),
            "left",
        )
        bad = joined.where(~F.col(f"p.median_price_{k}year_ago").eqNullSafe(F.col("h.median_price")))
        assert bad.count() == 0


def test_each_forecast_year_feeds_its_ward_medians_back(run):
    area = run.scenario.select("id", "area_sqm")
    rows = run.predictions.where(F.col("year") > presets.FORECAST_BASE_YEAR).join(area, "id").toPandas()
    rows["unit"] = rows["prediction"] / rows["area_sqm"].astype(float).where(rows["area_sqm"] != 0)
    expected = rows.groupby(["municipality", "year"])["unit"].median()
    found = run.history.where(F.col("year") > presets.FORECAST_BASE_YEAR).toPandas().set_index(["municipality", "year"])["median_price"]
    assert len(found) == len(expected) > 0
    assert ((found - expected).abs() <= 1e-9 * expected.abs()).all()


def test_wide_predictions_equal_the_yearly_rows(run):
    wide = forecast.predictions_wide(run.forecasts, [2025, 2030, 2031]).toPandas().set_index("id")
    long = run.predictions.toPandas().pivot(index="id", columns="year", values="prediction")
    assert len(wide) == len(long) and wide["pred_2031"].isna().all()
    assert all((wide[f"pred_{y}"] == long[y].reindex(wide.index)).all() for y in (2025, 2030))


def test_index_base_year_is_100(spark, run):
    idx = forecast.price_index(run.forecasts, presets.FORECAST_BASE_YEAR)
    base = idx.where(F.col("year") == presets.FORECAST_BASE_YEAR).collect()
    assert base and all(r["rate_of_increase"] == 100.0 for r in base)
    ranked = forecast.rank_by_value(idx.where(F.col("year") == 2030), "municipality", "rate_of_increase").collect()
    assert sorted(r["position"] for r in ranked) == list(range(1, len(ranked) + 1))


def test_agreement_counts_equal_predictions(spark):
    rows = [("a", [(2025, 1.0), (2026, 1.0), (2027, 2.0)]), ("b", [(2025, 5.0), (2026, 6.0), (2027, None)]), ("c", [(2026, 7.0)]), ("d", [(2025, 3.0), (2026, 3.0), (2027, 3.0)])]
    forecasts = spark.createDataFrame(rows, "id string, forecasts array<struct<year: bigint, prediction: double>>")
    got = {r["year"]: (r["n_ids"], r["share_identical"]) for r in forecast.prediction_agreement(forecasts, "made up", 2025, [2026, 2027]).collect()}
    assert got == {2026: (3, pytest.approx(2 / 3)), 2027: (2, 0.5)}


def test_sweep_is_flat_where_recursion_moves(spark, data_dir, run):
    inp = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    sweep = forecast.sweep_by_property(run.scenario, run.model, inp.milestones, plans.FORECAST_YEARS)
    agree = {(r["year"]): r for r in forecast.prediction_agreement(sweep, "sweep", 2025, [2026, 2027]).collect()}
    rec = {(r["year"]): r for r in forecast.prediction_agreement(run.forecasts, "recursive", 2025, [2026, 2027]).collect()}
    assert all(r["n_ids"] == agree[y]["n_ids"] for y, r in rec.items())
    # Without new lags only the year and the flags can move a price, and no year after 2025 has a bin of its own.
    assert all(r["share_identical"] < agree[y]["share_identical"] for y, r in rec.items())


def test_split_scoring_equals_direct_scoring(spark, data_dir, run):
    from wardcast.operators.additive import score

    inp = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    sweep = forecast.scenario_sweep(run.scenario, run.model, inp.milestones, [2027])
    direct = score(forecast.at_year(run.scenario, 2027, inp.milestones), run.model, keep=["id"])
    joined = sweep.join(direct.withColumnRenamed("prediction", "d"), "id")
    assert joined.count() == run.scenario.count()
    worst = joined.agg(F.max(F.abs(F.col("prediction") - F.col("d")) / F.greatest(F.abs(F.col("d")), F.lit(1.0)))).first()[0]
    assert worst < 1e-9


def test_refit_reports_both_models_side_by_side(spark, data_dir, run, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    both = jobs.modelling_with_refit(spark, base, str(tmp_path)).toPandas().set_index(["model", "municipality", "year"])["rate_of_increase"]
    given = forecast.price_index(run.forecasts).toPandas().set_index(["municipality", "year"])["rate_of_increase"]
    assert both["fold3"].sort_index().to_numpy() == pytest.approx(given.sort_index().to_numpy(), nan_ok=True)
    assert both["fold3"].index.sort_values().equals(both["refit"].index.sort_values())
    assert (both.xs(2025, level="year") == 100).all() and not both["fold3"].sort_index().equals(both["refit"].sort_index())
    assert spark.read.parquet(str(tmp_path / "backtest_metrics")).count() == 3
    assert spark.read.parquet(str(tmp_path / "refitted_model_terms")).where("term = 'intercept'").count() == 1
    assert spark.read.option("header", True).csv(str(tmp_path / "refitted_price_index_csv")).count() == len(both["refit"])
