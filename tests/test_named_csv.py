"""CSV files read by the names in their header lines. All rows are made up for the tests."""

import csv

import pytest

from wardcast import presets
from wardcast.plans.load import ingest_event_calendars, ingest_lodging_files
from wardcast.sources.versions import Catalogue

LODGINGS = [
    ("簡易宿所営業", "宿, \"海\"", "大阪府大阪市潮見区東浜町1", 34.65, 135.4),
    ("簡易宿所営業", " 空白 ", "大阪府大阪市潮見区東浜町1", None, None),
    ("住宅宿泊事業", "back\\slash\\", "大阪府河内野市1", 34.123456789012, 135.0),
    ("住宅宿泊事業", "back\\slash\\", "大阪府河内野市1", 34.123456789012, 135.0),
]


def write(path, header, rows, order=None):
    order = order or range(len(header))
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file)
        writer.writerow([header[i] for i in order])
        writer.writerows([["" if row[i] is None else row[i] for i in order] for row in rows])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 2, 0, 1, 3)])
@pytest.mark.parametrize("name", ["宿", "line\nbreak, in a \"name\""])
def test_lodgings_in_any_column_order(spark, tmp_path, order, name):
    rows = [*LODGINGS, ("簡易宿所営業", name, "大阪府大阪市潮見区2", 1.0, 2.0)]
    (tmp_path / "files").mkdir()
    write(tmp_path / "files" / "list.csv", list(presets.LODGING_HEADERS), rows, order)
    catalogue = Catalogue(spark, str(tmp_path / "catalogue"))
    for _ in range(2):  # a second run replaces the tables
        assert rows_of(ingest_lodging_files(catalogue, str(tmp_path / "files"))) == sorted(rows, key=repr)
        assert {tuple(r) for r in catalogue.table("silver_facilities").collect()} == {("潮見区", 3), (None, 2)}


def test_calendars_of_any_program(spark, tmp_path):
    header = list(presets.CALENDAR_HEADERS)
    files = {
        "expo": ([("潮見区", "announcement", 2018, "a, \"b\""), ("潮見区", "announcement", 2018, "a, \"b\"")], None),
        "new_line": ([("椿区", "implementation", 2030, None)], (3, 1, 0, 2)),
    }
    for program, (rows, order) in files.items():
        write(tmp_path / f"{program}_event_time_series.csv", header, rows, order)
    write(tmp_path / "notes.csv", ["x"], [("not a calendar",)])
    found = ingest_event_calendars(Catalogue(spark, str(tmp_path / "catalogue")), str(tmp_path))
    assert rows_of(found) == sorted(((p, *r) for p, (rows, _) in files.items() for r in rows), key=repr)
