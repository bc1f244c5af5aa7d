"""File sources: CP932 transaction files, drifting resident files and workbooks, on small made-up files."""

import os
import tempfile
from xml.etree import ElementTree
import zipfile

from pyspark.sql import functions as F

from wardcast.operators.side_tables import guests_by_year, residents_from_rows
from wardcast.presets import DEAL_HEADERS
from wardcast.sources.resident_files import read_resident_files
from wardcast.plans.features import ingest_guest_xlsx
from wardcast.sources import workbooks
from wardcast.sources.workbooks import read_workbook_cells


def test_resident_files_are_matched_by_header(spark):
    folder = tempfile.mkdtemp(prefix="residents-")
    # Made-up counts in three header variants: usual, short names with a trailing column, no total.
    files = {
        "2016_a.csv": "区名,外国人男,外国人女,計,外国人を含む世帯数\r\n北区,1,2,3,4\r\n合計,1,2,3,4\r\n",
        "2018_b.csv": "区名,男,女,計,世帯数,\r\n北区,5,6,11,7,\r\n\r\n",
        "2025_c.csv": "区名,外国人男,外国人女,外国人を含む世帯数\r\n大阪府大阪市北区,8,9,10\r\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8-sig", newline="") as fh:
            fh.write(text)
    out = {r["year"]: r for r in residents_from_rows(read_resident_files(spark, folder)).collect()}
    assert set(out) == {2016, 2018, 2025}
    assert (out[2018]["foreign_male_counts"], out[2018]["total_counts"], out[2018]["include_foreign_household_counts"]) == (5, 11, 7)
    assert out[2025]["municipality"] == "北区" and out[2025]["total_counts"] == 17
    assert out[2025]["include_foreign_household_counts"] == 10


def _xlsx(path, sheet, rows):
    shared, cells = [], []
    for r, values in enumerate(rows, start=1):
        row_xml = []
        for c, v in enumerate(values):
            ref = chr(ord("A") + c) + str(r) if c < 26 else "A" + chr(ord("A") + c - 26) + str(r)
            if v is None:
                continue
            if isinstance(v, str):
                shared.append(v)
                row_xml.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                row_xml.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{r}">{"".join(row_xml)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="表紙" sheetId="1" r:id="rId1"/><sheet name="{sheet}" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(cells)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")


def test_workbook_cells_give_the_prefecture_total(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    # Made-up guest counts: a title row, a header row, another region and the prefecture row.
    rows = [["第3表　施設所在地別"], None, ["施設所在地"] + [f"{m}月" for m in range(1, 13)] + ["年計"],
            ["湊県"] + [1] * 12 + [12], ["　大阪府"] + [10] * 12 + [120]]
    _xlsx(os.path.join(folder, "201900.xlsx"), "第3表(年計)", [r or [] for r in rows])
    cells = read_workbook_cells(spark, folder)
    assert cells.where((F.col("row_no") == 4) & (F.col("col_no") == 13)).first()["cell_text"] == "120"
    out = [tuple(r) for r in guests_by_year(cells).collect()]
    assert out == [(2019, 120)]


def test_guest_totals_of_the_published_workbooks(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = ingest_guest_xlsx(spark, base).collect()
    names = [r["file_name"] for r in spark.read.parquet(os.path.join(base, "guest_workbooks.parquet")).select("file_name").collect()]
    assert sorted(r["year"] for r in rows) == sorted(int(n[:4]) for n in names)
    assert all(r["actual_foreign_guests"] is None or r["actual_foreign_guests"] > 0 for r in rows)


def test_reading_aids_are_left_out():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    node = ElementTree.fromstring(f'<si xmlns="{main}"><r><t>大阪</t></r><r><t>府</t></r><rPh sb="0" eb="2"><t>オオサカ</t></rPh></si>')
    assert workbooks._text(node) == "大阪府"


def test_utf8_csv_with_byte_order_mark(spark):
    from wardcast.sources.tables import scan_utf8_csv

    folder = tempfile.mkdtemp(prefix="calendar-")
    # A made-up event calendar with a byte-order mark, CRLF line ends and a blank last line.
    with open(os.path.join(folder, "events.csv"), "w", encoding="utf-8-sig", newline="") as fh:
        fh.write("municipality,event_type,year,detail\r\n北区,announcement,2018,発表\r\n北区,implementation,2025,\r\n\r\n")
    rows = scan_utf8_csv(spark, folder, "municipality string, event_type string, year long, detail string").collect()
    assert [(r["municipality"], r["year"], r["detail"]) for r in rows] == [("北区", 2018, "発表"), ("北区", 2025, None)]
