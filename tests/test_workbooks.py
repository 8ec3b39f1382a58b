"""Workbooks decode into raw report rows that classify and clean like the stored raw rows."""

import datetime as dt
import os
import tracemalloc

from moraflow.operators import ingest as ig
from moraflow.sources.workbooks import Workbook, decode_files, read_workbooks
from tests.xlsx_writer import odd_workbook, write_xlsx


def test_round_trip(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "entrada")
    os.makedirs(os.path.join(folder, "dia2"))
    # Made-up overdue report with a blank cell, a padded folio and a date-formatted cell.
    write_xlsx(os.path.join(folder, "a_saldos.xlsx"),
               ["FOLIO DE LA VENTA", "CLIENTE", "MONTO TOTAL VENCIDO", "FECHA DE ÚLTIMO PAGO"],
               [["7", "Ana", "$1,234.50", dt.date(2024, 3, 5)], [" 7.0 ", None, 10, None],
                ["007", "Luis", "N/A", "5/3/2024"]])
    write_xlsx(os.path.join(folder, "dia2", "b_pagos.xlsx"),
               ["Folio de la venta", "Monto pagado"], [["7", 100], ["8", -50.5]], start_row=2)
    raw = read_workbooks(spark, folder)
    rows = sorted((os.path.basename(r["file"]), r["file_seq"], r["row_no"], tuple(sorted(r["cells"].items())))
                  for r in raw.collect())
    assert rows[0] == ("a_saldos.xlsx", 1, 2, (("CLIENTE", "Ana"), ("FECHA DE ÚLTIMO PAGO", "2024-03-05"),
                                               ("FOLIO DE LA VENTA", "7"), ("MONTO TOTAL VENCIDO", "$1,234.50")))
    assert rows[1][3] == (("CLIENTE", None), ("FECHA DE ÚLTIMO PAGO", None), ("FOLIO DE LA VENTA", " 7.0 "),
                          ("MONTO TOTAL VENCIDO", "10"))
    assert rows[3][:3] == ("b_pagos.xlsx", 2, 3) and rows[4][3] == (("Folio de la venta", "8"), ("Monto pagado", "-50.5"))
    kinds = {os.path.basename(r["file"]): r["tipo"] for r in ig.classify_reports(raw).collect()}
    assert kinds == {"a_saldos.xlsx": "saldos_vencidos", "b_pagos.xlsx": "pagos"}
    batch = ig.ReportBatch(raw)
    overdue = {r["folio"]: r for r in batch.mirror("saldos_vencidos", dt.datetime(2025, 7, 1)).collect()}
    assert set(overdue) == {"7", "007"} and overdue["7"]["monto_vencido"] == 10
    assert overdue["007"]["fecha_ultimo_pago"] == dt.date(2024, 3, 5)


HEADER = '<row><c t="inlineStr"><is><t>A</t></is></c><c t="inlineStr"><is><t>B</t></is></c></row>'


def test_odd_cells_of_valid_workbooks():
    def cells(rows, **parts):
        return [(number, *found.values()) for number, found in Workbook.of(odd_workbook(HEADER + rows, **parts)).rows()]

    # cells and rows without references follow the one before
    assert cells('<row><c><v>1</v></c><c><v>2</v></c></row><row r="9"><c r="B9"><v>3</v></c></row><row><c><v>4</v></c></row>') == [
        (2, "1", "2"), (9, None, "3"), (10, "4", None)]
    # dates: the ends of both calendars, days that never were, and days beyond the calendar
    days = "".join(f'<row><c s="1"><v>{n}</v></c></row>' for n in (1, 59, 60, 61, 45356, 99999999, 0.5))
    assert [row[1] for row in cells(days)] == ["1900-01-01", "1900-02-28", "60", "1900-03-01", "2024-03-05", "99999999", "0.5"]
    assert [row[1] for row in cells(days, settings='<workbookPr date1904="1"/>')][0::4] == ["1904-01-02", "2028-03-06"]
    # text formatted in part is whole, hints on how to say it are left out
    said = '<si><r><t>Mé</t></r><r><t xml:space="preserve">xico </t></r><rPh sb="0" eb="1"><t>me</t></rPh></si>'
    assert cells('<row><c t="s"><v>0</v></c></row>', strings=said) == [(2, "México ", None)]


def test_a_broken_workbook_gives_no_rows_and_stops_no_other(spark):
    good = odd_workbook(HEADER + "<row><c><v>1</v></c></row>")
    bad = [b"", good[: len(good) // 2], odd_workbook(HEADER + '<row><c><v>1</v></c></row><row><c t="s"><v>7</v></c></row>'), odd_workbook(HEADER + "<row><c>")]
    files = [("good", 1, good), *((f"bad{n}", 2, content) for n, content in enumerate(bad)), ("null", 3, None), ("empty", None, odd_workbook(HEADER))]
    found = decode_files(spark.createDataFrame(files, "file string, file_seq long, content binary")).collect()
    assert {(r.file, r.row_no, r.falta) for r in found} == {
        ("good", 2, None), ("empty", None, "vacio"), *((name, None, "ilegible") for name in ("bad0", "bad1", "bad2", "bad3", "null"))}


def test_memory_does_not_grow_with_the_rows():
    def peak(rows):
        content = odd_workbook(HEADER + "<row><c><v>1</v></c><c><v>2.5</v></c></row>" * rows)
        tracemalloc.start()
        assert sum(1 for _ in Workbook.of(content).rows()) == rows
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(40_000) < 1.5 * peak(4_000)
