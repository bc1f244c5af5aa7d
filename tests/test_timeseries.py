"""Residual bands, surges and the trend comparison on values worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from wardcast.operators import timeseries

SCHEMA = "series string, date string, value double, trend double, seasonal double, resid double"


@pytest.fixture(scope="module")
def decomposed(spark):
    rows = [("大阪市", "2020-01-01", 9.0, 10.0, 0.0, -1.0), ("大阪市", "2020-04-01", 12.0, 11.0, 0.0, 1.0), ("大阪市", "2020-07-01", 12.0, 12.0, 0.0, 0.0)]
    rows += [("潮見区", "2020-01-01", 5.0, 3.0, 0.0, 2.0), ("潮見区", "2021-04-01", 5.0, 6.96, 0.0, -1.96), ("朝霧区", "2022-10-01", 5.0, 3.0, 0.0, 2.0), ("椿区", "2022-10-01", 5.0, 3.1, 0.0, 1.9)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("date", F.to_date("date"))


def test_bands_are_those_of_the_city(decomposed):
    # The city's residuals -1, 1 and 0 have a sample deviation of 1.
    rows = {(r["series"], str(r["date"])): (r["band"], r["outside"]) for r in timeseries.residual_bands(decomposed).collect()}
    assert len(rows) == 7 and all(abs(band - 1.96) < 1e-12 for band, _ in rows.values())
    assert {key for key, (_, outside) in rows.items() if outside} == {("潮見区", "2020-01-01"), ("朝霧区", "2022-10-01")}


def test_surges_meet_the_milestones_of_three_years(spark, decomposed):
    milestones = spark.createDataFrame(
        [("expo", "潮見区", "announcement", y, d) for y, d in ((2016, "too early"), (2017, "a"), (2017, "b"), (2020, None), (2020, None), (2021, "too late"))]
        + [("ir", "潮見区", "announcement", 2019, ""), ("expo", "椿区", "announcement", 2022, ""), ("expo", "大阪市", "announcement", 2020, "")],
        "program string, municipality string, event_type string, year bigint, detail string",
    )
    found = sorted((tuple(r)[:2] + tuple(r)[3:] for r in timeseries.match_surges(timeseries.residual_bands(decomposed), milestones).collect()), key=repr)
    surge, lonely = ("潮見区", datetime.date(2020, 1, 1)), ("朝霧区", datetime.date(2022, 10, 1))
    assert found == sorted([
        (*surge, "expo", "announcement", 2017, 3), (*surge, "expo", "announcement", 2020, 0), (*surge, "ir", "announcement", 2019, 1), (*lonely, None, None, None, None),
    ], key=repr)


def test_comparison_stacks_the_chosen_trends(decomposed):
    rows = {tuple(r) for r in timeseries.trend_comparison(decomposed, ("潮見区", "大阪市")).collect()}
    assert rows == {(datetime.date(2020, m, 1), v, "大阪市") for m, v in ((1, 10.0), (4, 11.0), (7, 12.0))} | {
        (datetime.date(2020, 1, 1), 3.0, "潮見区"), (datetime.date(2021, 4, 1), 6.96, "潮見区")}
