"""Tables with versions, and the revision of one year of transactions. All transactions are made up for the tests."""

import csv

import pytest
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.sources.versions import NONE, WHOLE, Catalogue, write_part, write_parts

DEAL = {
    "type": "中古マンション等", "price_info_class": "成約価格情報", "municipality_code": "27102", "prefecture": "大阪府", "municipality": "大阪市潮見区",
    "time_to_station": "30分～60分", "transaction_price": "20000000", "area_sqm": "50", "building_year": "1998年", "transaction_period": "2022年第2四半期",
}


def deals(spark, *changes):
    rows = [[str(i), *((DEAL | change).get(name) for _, name in presets.DEAL_HEADERS)] for i, change in enumerate(changes)]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in presets.RAW_DEAL_COLUMNS))


def revised_file(folder, *changes):
    folder.mkdir()
    with open(folder / "revised.csv", "w", encoding="cp932", newline="") as file:
        writer = csv.writer(file)
        writer.writerow([header for header, _ in presets.DEAL_HEADERS])
        writer.writerows([(DEAL | change).get(name) or "" for _, name in presets.DEAL_HEADERS] for change in changes)
    return str(folder)


@pytest.fixture
def catalogue(spark, tmp_path):
    return Catalogue(spark, str(tmp_path / "catalogue"))


def prices(table):
    return {r["id"]: r["transaction_price"] for r in table.collect()}


def test_a_table_changes_part_by_part(spark, catalogue):
    assert catalogue.parts("t") == {}
    with pytest.raises(LookupError):
        catalogue.table("t")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "b")], "x int, y string")
    catalogue.publish({"t": write_parts(rows, "t", "y"), "other": {WHOLE: write_part(rows.limit(1), "other")}})
    before = catalogue.parts("t")
    assert set(before) == {"a", "b", NONE} and {r["x"] for r in catalogue.table("t").collect()} == {1, 2, 3, 4}
    catalogue.publish({"t": before | {"b": write_part(rows.select((F.col("x") * 10).alias("x")).where("x = 20"), "t")}})
    assert {r["x"] for r in catalogue.table("t").collect()} == {1, 20, 3}
    assert catalogue.parts("t")["a"] == before["a"] and catalogue.table("other").count() == 1
    assert write_parts(rows.limit(0), "t", "y").keys() == {WHOLE}
