"""Operators on small hand-made tables with known answers."""

import math

import numpy as np
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators import panel, reports, stats, timeseries
from wardcast.operators.cleaning import clean_transactions, validate_raw_deals
from wardcast.operators.features import calendar_year_lags, lag_panel, lags_from_history
from wardcast.operators.side_tables import event_step_flags, first_milestone_pivot
from wardcast.operators.stats import grouped_median
from wardcast.operators.stl import stl
from wardcast.session import written


def test_exact_median_even_count_nulls_and_null_keys(spark):
    rows = [("a", v, None) for v in (1.0, 2.0, 4.0, 7.0, None)] + [("b", 5.0, 1.0), (None, 1.0, 3.0), (None, 3.0, None), ("c", None, 2.0)]
    df = spark.createDataFrame(rows, "k string, v double, w double")
    out = {r["k"]: (r["m"], r["w"], r["n"]) for r in grouped_median(df, ["k"], {"m": "v", "w": "w"}, count_alias="n").collect()}
    assert out == {"a": (3.0, None, 5), "b": (5.0, 1.0, 1), None: (2.0, 3.0, 2), "c": (None, 2.0, 1)}


def test_median_of_a_hot_group_and_many_small_ones(spark):
    rng = np.random.default_rng(7)
    groups = {"hot": rng.normal(size=200_001), **{f"k{i}": rng.normal(size=rng.integers(1, 40)) for i in range(30)}}
    df = spark.createDataFrame([(k, float(x)) for k, xs in groups.items() for x in xs], "k string, v double").repartition(5)
    out = {r["k"]: r["m"] for r in grouped_median(df, ["k"], {"m": "v"}).collect()}
    assert out == {k: float(np.median(xs)) for k, xs in groups.items()}


def test_medians_of_a_stored_table_do_not_write_its_rows_again(spark, monkeypatch):
    made = []
    monkeypatch.setattr(stats, "written", lambda df, name: made.append(name) or written(df, name))
    groups = {"low": [-9e300, -2.0, -0.5], "zero": [-1e-310, 0.0, 0.0, 1e-310], "wide": [-3.0, 1e-9, 7e200, math.inf], "same": [5.0] * 9}
    df = spark.createDataFrame([(k, x) for k, xs in groups.items() for x in xs], "k string, v double")
    out = {r["k"]: r["m"] for r in grouped_median(df, ["k"], {"m": "v"}, stored=True).collect()}
    assert out == {k: float(np.median(xs)) for k, xs in groups.items()}
    assert made == ["median-bounds"]


def test_clean_transactions_on_hand_made_rows(spark):
    columns = [*presets.RAW_DEAL_COLUMNS]
    row = dict.fromkeys(columns) | {"id": "1", "municipality": "大阪市潮見区", "transaction_price": "100", "area_sqm": "2,000㎡以上",
        "building_year": "戦前", "time_to_station": "30分～60分", "transaction_period": "2014年第2四半期"}
    other = row | {"id": "2", "area_sqm": "50", "building_year": "1998年", "time_to_station": "2H～", "transaction_period": None}
    town = row | {"id": "3", "municipality": "河内野市"}
    df = spark.createDataFrame([tuple(r[c] for c in columns) for r in (row, other, town)], ", ".join(f"{c} string" for c in columns))
    out = {r["id"]: r for r in clean_transactions(df).collect()}
    assert set(out) == {"1", "2"}
    names = ("municipality", "transaction_price", "area_sqm", "area_no_max_limit_flag", "building_year", "building_before_war_flag",
             "time_to_station", "time_range_write_flag", "time_no_max_limit_flag", "transaction_year")
    assert tuple(out["1"][n] for n in names) == ("潮見区", 100, None, 1, None, 1, 45, 1, 0, 2014)
    assert tuple(out["2"][n] for n in names) == ("潮見区", 100, 50, 0, 1998, 0, 135, 1, 1, None)
    assert out["1"]["transaction_quarter"] == 2


def test_values_that_end_in_a_line_break_are_bad(spark):
    columns = [*presets.RAW_DEAL_COLUMNS]
    row = dict.fromkeys(columns) | {"id": "1", "coverage_ratio": "60\n", "floor_area_ratio": "200"}
    df = spark.createDataFrame([tuple(row[c] for c in columns)], ", ".join(f"{c} string" for c in columns))
    assert [(r["column_name"], r["value"]) for r in validate_raw_deals(df).collect()] == [("coverage_ratio", "60\n")]


def test_lags_count_rows_but_calendar_lags_count_years(spark):
    medians = spark.createDataFrame([("w", 2019, 10.0), ("w", 2021, 30.0)], "municipality string, transaction_year long, median_price double")
    w1 = {r["transaction_year"]: r["median_price_1year_ago"] for r in lag_panel(medians).collect()}
    assert w1[2021] == 10.0
    cal = calendar_year_lags(medians, 2021, 2021).first()
    assert cal["median_price_1year_ago"] is None and cal["median_price_2year_ago"] == 10.0


def test_lags_from_history_keeps_rows(spark):
    rows = spark.createDataFrame([("1", "w", 2022), ("2", "w", 2022), ("3", "v", 2022)], "id string, municipality string, transaction_year long")
    hist = spark.createDataFrame([("w", 2021, 5.0), ("w", 2017, 1.0)], "municipality string, year long, median_price double")
    out = {r["id"]: (r["median_price_1year_ago"], r["median_price_5year_ago"]) for r in lags_from_history(rows, hist).collect()}
    assert out == {"1": (5.0, 1.0), "2": (5.0, 1.0), "3": (None, None)}


def test_event_flags_first_year_wins_and_include_event_year(spark):
    ms = spark.createDataFrame(
        [("expo", "w", "development_start", 2023, None), ("expo", "w", "development_start", 2018, "x"),
         ("expo", "w", "development_start", 2018, "x")],
        "program string, municipality string, event_type string, year long, detail string",
    )
    rows = spark.createDataFrame([("a", "w", 2017), ("b", "w", 2018), ("c", "v", 2030), ("d", "w", None)], "id string, municipality string, transaction_year long")
    out = {r["id"]: r["expo_development_start_flag"] for r in event_step_flags(rows, ms).collect()}
    assert out == {"a": 0, "b": 1, "c": 0, "d": 0}
    piv = first_milestone_pivot(ms).first()
    assert piv["development_start"] == 2018 and piv["announcement"] is None


def test_interpolation_rules(spark):
    vals = [None, 1.0, None, 3.0, None]
    df = spark.createDataFrame([("w", i, v) for i, v in enumerate(vals)], "k string, t int, v double")
    out = [r["f"] for r in panel.interpolate_linear(df, ["k"], "t", "v", "f").orderBy("t").collect()]
    assert out == [None, 1.0, 2.0, 3.0, 3.0]


def test_correlation_nulls_for_constant_or_single(spark):
    df = spark.createDataFrame(
        [(2020, 1, 1.0, 5.0), (2020, 1, 1.0, 6.0), (2020, 2, 2.0, 3.0), (2020, 3, 1.0, 1.0), (2020, 3, 2.0, 3.0)],
        "transaction_year long, transaction_quarter long, x double, y double",
    )
    out = {r["transaction_quarter"]: r["correlation"] for r in reports.correlation_by_period(df, "x", "y").collect()}
    assert out[1] is None and out[2] is None and math.isclose(out[3], 1.0)


def test_stl_recovers_line_and_pattern():
    n = 48
    line = 1000 + 37.5 * np.arange(n)
    pattern = np.tile([5.0, -3.0, -4.0, 2.0], n // 4)
    t, s, r = stl(line + pattern)
    assert np.allclose(t, line, atol=1e-8) and np.allclose(s, pattern, atol=1e-8) and np.allclose(r, 0, atol=1e-8)


def test_decomposition_components_add_up(spark):
    rng = np.random.default_rng(3)
    rows = [("a", f"20{10 + i // 4}-{3 * (i % 4) + 1:02d}-01", float(v)) for i, v in enumerate(rng.normal(size=20).cumsum())]
    rows += [("short", "2020-01-01", 1.0)]
    df = spark.createDataFrame(rows, "series string, d string, value double").select("series", F.to_date("d").alias("date"), "value")
    out = timeseries.decompose(df).collect()
    assert {r["series"] for r in out} == {"a"}
    assert all(abs(r["trend"] + r["seasonal"] + r["resid"] - r["value"]) < 1e-9 for r in out)


def test_growth_example(spark):
    df = spark.createDataFrame(
        [("s", "2023-04-01", 396669.8560601397), ("s", "2025-04-01", 479979.0215124488)], "series string, d string, trend double"
    ).select("series", F.to_date("d").alias("date"), "trend")
    rows = {str(r["target_date"]): r["growth_pct"] for r in timeseries.growth_from_base(df).collect()}
    assert round(rows["2025-04-01"], 4) == 21.0021 and rows["2025-07-01"] is None


def test_histogram_last_bin_holds_max_and_constant_series(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(11)] + [("c", 2.0), ("c", 2.0)], "series string, resid double")
    out = {(r["series"], r["bin"]): r["n"] for r in timeseries.residual_histogram(df).collect()}
    assert out[("a", 10)] == 2 and sum(v for (s, _), v in out.items() if s == "a") == 11
    assert out[("c", 1)] == 2 and len([k for k in out if k[0] == "c"]) == 10


def test_extremes_ties_by_date(spark):
    df = spark.createDataFrame([("s", "2020-01-01", 1.0), ("s", "2020-04-01", 1.0), ("s", "2020-07-01", -2.0)], "series string, d string, resid double").select(
        "series", F.to_date("d").alias("date"), "resid")
    out = {(r["direction"], r["rank"]): str(r["date"]) for r in timeseries.residual_extremes(df).collect()}
    assert out[("high", 1)] == "2020-01-01" and out[("high", 2)] == "2020-04-01" and out[("low", 1)] == "2020-07-01"


def test_event_dates_take_the_first_year_per_type(spark):
    # A made-up milestone calendar.
    ms = spark.createDataFrame(
        [("expo", "潮見区", "development_start", 2022), ("expo", "潮見区", "development_start", 2019),
         ("ir", "潮見区", "announcement", 2019), ("expo", "朝霧区", "announcement", 2017)],
        "program string, municipality string, event_type string, year long",
    )
    rows = [(str(r["date"]), r["label"]) for r in timeseries.event_dates(ms).collect()]
    assert rows == [("2019-01-01", "development_start")]


def test_global_position_matches_a_single_window(spark):
    from pyspark.sql import Window

    from wardcast.operators.stats import global_position

    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(f"k{i}", int(v)) for i, v in enumerate(rng.integers(0, 50, 5000))], "k string, v long")
    order = [F.desc("v"), F.col("k").asc()]
    ours = {r["k"]: r["position"] for r in global_position(df.repartition(7), order).collect()}
    w = Window.orderBy(*order)
    ref = {r["k"]: r["p"] for r in df.select("k", F.row_number().over(w).alias("p")).collect()}
    assert ours == ref
