"""Parsers and scalar expressions on hand-made values, odd ones included."""

import math

import pytest

from wardcast.functions import parsing
from wardcast.operators.cleaning import clean_transactions, validate_raw_deals
from wardcast.presets import RAW_DEAL_COLUMNS


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_top_code_to_null(spark):
    value, flag = parsing.top_coded_to_null("v")
    rows = one_column(spark, ["2,000㎡以上", "65", None]).select(value, flag).collect()
    assert [tuple(r) for r in rows] == [(None, 1), (65, 0), (None, 0)]


def test_building_year(spark):
    value, flag = parsing.parse_building_year("v")
    rows = one_column(spark, ["戦前", "1998年", None]).select(value, flag).collect()
    assert [tuple(r) for r in rows] == [(None, 1), (1998, 0), (None, 0)]


def test_range_minutes(spark):
    out = parsing.parse_range_minutes("v")
    rows = one_column(spark, ["30分～60分", "2H～", "7", None, "1H～1H30", "1H30～2H"]).select(*out).collect()
    assert [tuple(r) for r in rows] == [(45, 1, 0), (135, 1, 1), (7, 0, 0), (None, 0, 0), (75, 1, 0), (105, 1, 0)]


def test_period(spark):
    df = one_column(spark, ["2014年第2四半期", None, "2020年第4四半期", "2021年第1四半期"])
    rows = df.select(parsing.parse_period_year("v"), parsing.parse_period_quarter("v")).collect()
    assert [tuple(r) for r in rows] == [(2014, 2), (None, 1), (2020, 4), (2021, 1)]


def test_ward_from_address(spark):
    df = one_column(spark, ["大阪府大阪市北区梅田", "大阪府河内野市東浜町1-2-3", "大阪府大阪市潮見区東浜町一丁目1-2-3", None])
    rows = [r[0] for r in df.select(parsing.ward_from_address("v")).collect()]
    assert rows == ["北区", None, "潮見区", None]


def test_haversine_matches_published_distance(spark):
    df = spark.createDataFrame([(34.7089068, 135.5260292), (None, 135.0)], "lat double, lng double")
    rows = [r[0] for r in df.select(parsing.haversine_km("lat", "lng", 34.6517082, 135.3895961)).collect()]
    assert math.isclose(rows[0], 14.00316660495732, rel_tol=1e-12)
    assert rows[1] is None


def test_quarter_start(spark):
    df = spark.createDataFrame([(2014, 1), (2025, 4)], "y long, q long")
    rows = [str(r[0]) for r in df.select(parsing.quarter_start("y", "q")).collect()]
    assert rows == ["2014-01-01", "2025-10-01"]


def raw_row(**kw):
    # A made-up raw transaction; tests override single fields.
    base = {c: None for c in RAW_DEAL_COLUMNS}
    base.update(id="x", type="中古マンション等", price_info_class="成約価格情報", municipality_code="27100",
                prefecture="大阪府", municipality="大阪市北区", transaction_price="1000", area_sqm="50")
    base.update(kw)
    return tuple(base[c] for c in RAW_DEAL_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_DEAL_COLUMNS))


def test_validation_flags_bad_forms(spark):
    # Deliberately malformed values made up for this test: full-width digits, a look-alike
    # range mark (U+301C), a padded number and a malformed period.
    rows = [
        raw_row(id="a", transaction_price="１０００"),
        raw_row(id="b", time_to_station="30分〜60分"),
        raw_row(id="c", coverage_ratio=" 60"),
        raw_row(id="d", transaction_period="2014年第5四半期"),
        raw_row(id="e", building_year="戦前", area_sqm="2,000㎡以上", time_to_station="2H～"),
        raw_row(id="f", municipality="河内野市", building_year="1998"),
    ]
    bad = {(r["id"], r["column_name"]) for r in validate_raw_deals(raw_frame(spark, rows)).collect()}
    assert bad == {("a", "transaction_price"), ("b", "time_to_station"), ("c", "coverage_ratio"),
                   ("d", "transaction_period"), ("f", "building_year")}


def test_strict_cleaning_fails_on_bad_value(spark):
    rows = [raw_row(id="a", transaction_price="１０００")]
    with pytest.raises(Exception):
        clean_transactions(raw_frame(spark, rows)).collect()


def test_cleaning_keeps_repeated_rows_and_drops_other_towns(spark):
    rows = [raw_row(id="a"), raw_row(id="b"), raw_row(id="c", municipality="河内野市")]
    out = clean_transactions(raw_frame(spark, rows)).collect()
    assert sorted(r["id"] for r in out) == ["a", "b"]
    assert {r["municipality"] for r in out} == {"北区"}
    assert all(r["area_no_max_limit_flag"] == 0 for r in out)


def test_flags_never_null(spark):
    rows = [raw_row(id="a", area_sqm="2,000㎡以上", building_year=None, time_to_station=None)]
    r = clean_transactions(raw_frame(spark, rows)).first()
    assert (r["area_no_max_limit_flag"], r["building_before_war_flag"], r["time_range_write_flag"],
            r["time_no_max_limit_flag"]) == (1, 0, 0, 0)
    assert r["transaction_quarter"] == 1 and r["transaction_year"] is None
